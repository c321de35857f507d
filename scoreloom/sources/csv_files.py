"""Read and write well-formed UTF-8 CSV files of any size with Spark's built-in CSV data source.

All files must share one schema. Use ``scoreloom.sources.deliveries`` for files that have
different headers or may be malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

from scoreloom.functions import csv_text
from scoreloom.functions.columns import column
from scoreloom.sources.storage import is_glob_pattern
from scoreloom.sources.versions import list_published_folders

# RFC 4180: quotes inside a field are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_others: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header and optional BOM, treating markers such as ``NA`` as null.

    Schema columns are matched by name, and a value that cannot be cast to its type fails the job.
    Without a schema, or with ``infer_others``, an extra pass infers the undeclared column types.
    Fields may span lines only with ``multiline``, which prevents Spark from splitting large files.
    If the path is a versioned job output, only the current version is read.
    """
    published_folders = (
        [] if is_glob_pattern(path) else list_published_folders(spark, path)
    )
    raw_df = spark.read.csv(
        published_folders or path,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    types = {field.name: field.dataType for field in schema or ()}
    missing_columns = [name for name in types if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    names = raw_df.columns if schema is None or infer_others else schema.names
    cleaned_df = raw_df.withColumns(
        {name: csv_text.null_if_missing(column(name)) for name in names}
    )
    undeclared = [name for name in names if name not in types]
    if undeclared:
        inferred = cleaned_df.agg(
            *[csv_text.inferred_type(column(name)) for name in undeclared]
        ).first()
        types |= {
            n: DataType.fromDDL(ddl or "string") for n, ddl in zip(undeclared, inferred)
        }
    return cleaned_df.select(*[_cast_column(name, types[name]) for name in names])


def _cast_column(name: str, data_type: DataType) -> Column:
    field = column(name)
    error_message = F.concat(
        F.lit(f"{name} must be {data_type.simpleString()}, not "), field
    )
    value = F.coalesce(
        csv_text.parse_field(field, data_type), F.raise_error(error_message)
    )
    return F.when(field.isNotNull(), value).alias(name)


def sink_csv(df: DataFrame, folder: str, bom: bool = True) -> None:
    """Write spreadsheet-compatible CSV files to a new folder.

    Each file starts with a BOM (if ``bom`` is set) and the header. Booleans are written as ``True``
    and ``False``, nulls and empty strings as empty fields, and whitespace is preserved. For a
    sorted DataFrame, file name order matches the sort order.
    """
    output_columns = [
        (
            F.when(column(field.name), "True").when(~column(field.name), "False")
            if isinstance(field.dataType, BooleanType)
            else column(field.name)
        )
        for field in df.schema
    ]
    first, *others = df.columns
    header = [csv_text.BYTE_ORDER_MARK + first if bom else first, *others]
    df.select(*output_columns).toDF(*header).write.csv(
        folder,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def scan_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read files written by ``sink_csv``. Only empty fields are null, so ``NA`` stays a string."""
    return spark.read.csv(
        folder, schema, multiLine=True, lineSep="\n", mode="FAILFAST", **_CSV_OPTIONS
    )
