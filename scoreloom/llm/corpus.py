"""Corpus table reader and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.sources.tables import table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def null_to_empty(text: str | Column = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def to_valid_utf8(text: str | Column = "text") -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def as_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def batch_udf(return_type: str) -> Callable:
    """Return an ``arrow_udf`` decorator for large values, with 4 MiB batches unless configured.

    Each task holds several off-heap copies of a batch. Spark exposes the batch size only as a
    session config, so it must stay set until the lazy plans that depend on it are executed.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, "4m"))
    return F.arrow_udf(return_type)
