"""Joins between fact tables and manually maintained lookup tables.

No broadcast hints are used. Spark broadcasts a lookup table whose files are below its size
threshold, and otherwise shuffles both sides and splits skewed partitions.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.functions.columns import column
from scoreloom.operators.filters import filter_present
from scoreloom.sources import storage
from scoreloom.sources.csv_files import scan_csv
from scoreloom.sources.tables import is_table

log = logging.getLogger(__name__)


def _join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str, only: Column | None = None
) -> DataFrame:
    # Spark resolves column names case-insensitively.
    overlap = set(map(str.lower, df.drop(on).columns)) & set(
        map(str.lower, lookup_df.columns)
    )

    def add_suffix(side_df: DataFrame, suffix: str) -> DataFrame:
        return side_df.toDF(
            *[c + suffix if c.lower() in overlap else c for c in side_df.columns]
        )

    left_df = add_suffix(df, "_x")
    right_df = add_suffix(lookup_df, "_y").withColumnRenamed(on, "_key")
    keys_match = column(on).eqNullSafe(F.col("_key"))
    return left_df.join(
        right_df, keys_match if only is None else keys_match & only, how
    ).drop("_key")


def join_left(
    df: DataFrame, lookup_df: DataFrame, on: str, only: Column | None = None
) -> DataFrame:
    """Left-join a lookup table using null-safe equality on the join key.

    Duplicate lookup keys multiply rows. Non-key columns present on both sides get the suffixes
    ``_x`` and ``_y``. ``only`` is an extra join condition; rows that fail it are left unmatched.
    """
    return _join_null_safe(df, lookup_df, on, "left", only)


def join_inner(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Like ``join_left``, but drop unmatched rows."""
    return _join_null_safe(df, lookup_df, on, "inner")


def join_inner_non_null(
    df: DataFrame, lookup_df: DataFrame, on: str, required: str
) -> DataFrame:
    """Like ``join_inner``, but ignore lookup rows whose ``required`` column is null or NaN."""
    return join_inner(df, filter_present(lookup_df, required), on)


def enrich_optional(df: DataFrame, location: str | None, on: str) -> DataFrame:
    """Left-join a CSV or Parquet lookup table if it exists; otherwise return ``df`` unchanged.

    Only a missing table is tolerated. One that exists but is unreadable or invalid raises an error.
    """
    spark = df.sparkSession
    if location is None or not storage.exists(spark, location):
        log.warning("no metadata at %s: the join is skipped", location)
        return df
    if is_table(location):
        lookup_df = spark.read.parquet(location)
    else:
        key_schema = StructType([df.schema[on]])
        lookup_df = scan_csv(
            spark, location, key_schema, infer_others=True, multiline=True
        )
    if on not in lookup_df.columns:
        raise ValueError(f"the metadata at {location} has no column {on!r}")
    return join_left(df, lookup_df, on)
