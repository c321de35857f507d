"""Parse and validate delivered CSV files that may have different headers and malformed records.

Spark's CSV reader applies one schema to all files and does not report why a record is invalid.
These functions instead take a DataFrame with one row per file (``file_id`` and ``content``) and
parse it with built-in expressions. Streaming DataFrames are also supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions import csv_text
from scoreloom.functions.columns import column, is_true, with_pushdown_barrier
from scoreloom.sources.storage import save_table
from scoreloom.sources.tables import is_table, read_files

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
NOT_UTF8 = "not_utf8"

_LARGE_FILE_BYTES = 1024 * 1024
_RECORDS_PER_CHUNK = 4096


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files from a Parquet table of files, or from a folder containing at least one."""
    files_df = read_files(spark, location, "file_id", "csv")
    if not is_table(location) and files_df.isEmpty():
        raise FileNotFoundError(f"no CSV files at {location}")
    return files_df.withColumn("content", F.col("content").cast("string"))


def _extract_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with the header as record 0. An empty file yields a null row.

    A single task must find each file's record boundaries, but that step is cheap. If ``length`` is
    available, records from large files are then repartitioned to avoid stragglers. The ``length``
    filter is pushed down to the scan, so each file is read only once either way.
    """
    if "length" in files_df.columns:
        is_large = F.col("length") > _LARGE_FILE_BYTES
        chunk_id = F.floor(F.col("record_no") / _RECORDS_PER_CHUNK)
        repartitioned_df = _split_into_chunks(files_df.filter(is_large)).repartition(
            "file_id", chunk_id
        )
        records_df = _split_into_chunks(files_df.filter(~is_large)).union(
            repartitioned_df
        )
    else:
        records_df = _split_into_chunks(files_df)
    return records_df.withColumn("fields", csv_text.split_fields(F.col("record")))


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    content = F.col("content")
    split_df = files_df.select(
        "file_id",
        is_true(content.startswith(csv_text.BYTE_ORDER_MARK)).alias("has_bom"),
        F.is_valid_utf8(content).alias("is_utf8"),
        csv_text.split_records(content).alias("records"),
    )
    with_header_df = split_df.withColumn(
        "header", csv_text.split_fields(F.get("records", 0))
    )
    exploded_records = F.posexplode_outer("records").alias("record_no", "record")
    return with_header_df.select(
        "file_id", "has_bom", "is_utf8", "header", exploded_records
    )


def _validate_records(
    records_df: DataFrame, schema: StructType, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Add each record's typed ``values`` and its rejection ``reason``, which is null if valid."""

    def get_field_text(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return (field if name in verbatim else csv_text.null_if_missing(field)).alias(
            name
        )

    texts, values = F.col("texts"), F.col("values")
    typed_df = records_df.withColumn(
        "texts", F.struct(*map(get_field_text, schema.names))
    ).withColumn(
        "values",
        F.struct(
            *[
                csv_text.parse_field(texts[f.name], f.dataType).alias(f.name)
                for f in schema
            ]
        ),
    )
    reason = F.when(F.size("fields") != F.size("header"), WRONG_WIDTH)
    reason = reason.when(~F.col("is_utf8"), NOT_UTF8)
    for name in schema.names:
        reason = reason.when(texts[name].isNotNull() & values[name].isNull(), BAD_VALUE)
    return typed_df.withColumn("reason", with_pushdown_barrier(reason))


def parse_deliveries(
    files_df: DataFrame, schema: StructType, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Parse all data records against the schema and add an ``accepted`` flag.

    Columns are matched by name, and missing columns are null. Markers such as ``NA`` become null
    except in the ``verbatim`` columns. Records with the wrong field count, an invalid encoding or
    a value that cannot be cast include the rejection ``reason`` and the raw ``record`` text.
    """
    accepted = F.col("reason").isNull()
    return _validate_records(
        _extract_records(files_df).filter(F.col("record_no") > 0), schema, verbatim
    ).select(
        "file_id",
        "record_no",
        *[F.when(accepted, F.col("values")[name]).alias(name) for name in schema.names],
        "reason",
        F.when(~accepted, F.col("record")).alias("record"),
        accepted.alias("accepted"),
    )


def ingest_deliveries(
    files_df: DataFrame, schema: StructType, folder: str
) -> DataFrame:
    """Parse the files once into a new table and return the accepted records.

    Typed records go to the ``accepted=true`` partition, and rejected records are quarantined in
    ``accepted=false``.
    """
    stored_df = save_table(
        parse_deliveries(files_df, schema), folder, partition_by=["accepted"]
    )
    return stored_df.filter("accepted").select(
        "file_id", "record_no", *map(column, schema.names)
    )


def audit_deliveries(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's BOM flag, missing column count and record counts by validation result."""
    expected_columns = F.lit(schema.names)
    missing_count = F.size(
        F.coalesce(F.array_except(expected_columns, F.col("header")), expected_columns)
    )
    is_record = F.col("record_no") > 0
    reason = F.col("reason")
    return (
        _validate_records(_extract_records(files_df), schema)
        .groupBy("file_id", "has_bom")
        .agg(
            F.max(F.when(~is_true(is_record), missing_count)).alias("missing_columns"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & (reason == WRONG_WIDTH)).alias("wrong_width"),
            F.count_if(is_record & reason.isin(BAD_VALUE, NOT_UTF8)).alias(
                "bad_values"
            ),
            F.count_if(is_record & reason.isNull()).alias("accepted"),
        )
    )


def infer_delivery_types(files_df: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count for each column of each file.

    Records with the wrong field count are skipped because their fields may be misaligned.
    """
    aligned_fields = F.when(F.size("fields") == F.size("header"), F.col("fields"))
    cells_df = _extract_records(files_df).select(
        "file_id",
        "record_no",
        "header",
        F.posexplode(aligned_fields).alias("place", "field"),
    )
    values_df = cells_df.select(
        "file_id",
        (F.col("place") + 1).alias("position"),
        F.get("header", F.col("place")).alias("column_name"),
        F.when(F.col("record_no") > 0, csv_text.null_if_missing(F.col("field"))).alias(
            "value"
        ),
    )
    return values_df.groupBy("file_id", "position", "column_name").agg(
        csv_text.inferred_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("non_null"),
    )
