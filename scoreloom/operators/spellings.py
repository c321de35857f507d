"""Canonicalize names that differ only in Unicode form, surrounding spaces or ASCII case."""

import unicodedata
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.operators.salting import join_lookup


def build_canonical_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each ``column_name`` and non-null ``name`` to its ``spelling`` and ``row_count``.

    Names are NFKC-normalized and trimmed; an empty result gets a null spelling. Names that then
    differ only in ASCII case map to the most frequent variant, with ties broken by code point
    order. Names are counted in a single scan, and only distinct names are processed further.
    """
    names = df.unpivot([], list(map(column, columns)), "column_name", "name").dropna()
    name_counts = names.groupBy("column_name", "name").agg(
        F.count("*").alias("row_count")
    )
    normalized = name_counts.withColumn("form", F.trim(_normalize_nfkc(F.col("name"))))
    frequency = F.sum("row_count").over(Window.partitionBy("column_name", "form"))
    lowercased = F.translate("form", ascii_uppercase, ascii_lowercase)
    variant_window = Window.partitionBy("column_name", lowercased)
    canonical = F.min(F.struct(-F.col("uses"), "form")).over(variant_window)["form"]
    return normalized.withColumn("uses", frequency).select(
        "column_name",
        "name",
        F.nullif(canonical, F.lit("")).alias("spelling"),
        "row_count",
    )


def apply_canonical_names(
    df: DataFrame, mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the values in ``columns`` using a materialized ``build_canonical_names`` result."""
    for name in columns:
        column_mapping = mapping.filter(F.col("column_name") == name)
        lookup = column_mapping.select(
            F.col("name").alias(name), F.col("spelling").alias("_spelling")
        )
        canonicalized = join_lookup(df, lookup, name).withColumn(
            name, F.col("_spelling")
        )
        df = canonicalized.select(*map(column, df.columns))
    return df


def _normalize_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization with a UDF, since Spark has no built-in for it."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFKC", value) for value in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize(text)
