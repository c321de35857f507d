"""Helpers for stored Parquet tables and for reading whole files into DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions.columns import column
from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.session import estimated_bytes, get_task_slots
from scoreloom.sources import storage
from scoreloom.sources.versions import list_published_folders

# A scan task gets at least 4 MiB, so below this size half of the task slots would stay idle.
_SMALL_BYTES_PER_SLOT = 2 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column that appears in the schema to its declared type."""
    common_fields = [field for field in schema if field.name in df.columns]
    return df.withColumns(
        {f.name: column(f.name).cast(f.dataType) for f in common_fields}
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all task slots before expensive parsing.

    A few megabytes of compressed text is a single scan task but takes seconds to parse. A DataFrame
    that is already large enough to saturate the cluster is returned unchanged to avoid a shuffle.
    """
    slots = get_task_slots(df.sparkSession)
    if estimated_bytes(df) < slots * _SMALL_BYTES_PER_SLOT:
        return df.repartition(slots, key)
    return df


def get_column_bounds(df: DataFrame, name: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals, for row group pruning in another scan."""
    # Collect as strings so that TIMESTAMP_NTZ values avoid time zone conversion.
    bounds = df.agg(F.min(name).cast("string"), F.max(name).cast("string")).first()
    min_value, max_value = (
        F.lit(bound).cast(df.schema[name].dataType) for bound in bounds
    )
    return min_value, max_value


def split_by_range(df: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into contiguous ranges of a non-null integer key."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return [df]
    width = (max_key - min_key) // num_splits + 1
    return [
        df.filter(F.col(key).between(start, min(start + width - 1, max_key)))
        for start in range(min_key, max_key + 1, width)
    ]


def read_files(
    spark: SparkSession, location: str, key: str, extension: str
) -> DataFrame:
    """Return one row per file, with ``key`` and ``content``. Raise if the location does not exist.

    The location is either a Parquet table with those two columns or a folder. A folder is searched
    recursively for the extension; the key is then the file path, and a ``length`` column is added.
    As usual in Spark, names that start with a dot or an underscore are ignored. If the location is
    a versioned job output, only the current version is read.
    """
    storage.require_literal_path(location)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"no input at {location}")
    if is_table(location):
        return repartition_if_small(spark.read.parquet(location), key).select(
            key, "content"
        )
    pattern = "*." + "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    scan_df = reader.load(list_published_folders(spark, location) or location)
    files_df = scan_df.select(F.col("path").alias(key), "content", "length")
    # Spark skips zero-byte files; add them back because they indicate failed deliveries.
    if (empty_files_df := storage.find_empty_files(scan_df)) is not None:
        return files_df.union(empty_files_df.select("path", F.lit(None), F.lit(0)))
    return files_df
