"""Exact quantiles that do not collect a group's values into a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
builds a histogram first, then uses cumulative counts to find the values at the required ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scoreloom.functions.columns import column
from scoreloom.operators.filters import filter_present
from scoreloom.operators.ordering import group_sum, running_sum, with_ordered_columns
from scoreloom.schemas import TEXT, build_schema
from scoreloom.sources.literals import from_columns
from scoreloom.sources.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_groups(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``mean``, ``std``, ``min_value``, quantiles and ``max_value``.

    Returns one row per group. ``quantiles`` maps output column names to probabilities. Quantile q
    is linearly interpolated at zero-based rank q(n - 1). ``std`` is the sample standard deviation.
    """
    keys = [column(key) for key in by]
    value = F.col("_value")
    weight = F.col("_weight")
    count = F.col("_count")
    grouped = filter_present(df, value_col).groupBy(
        *keys, column(value_col).cast("double").alias("_value")
    )
    histogram = with_ordered_columns(
        materialize(grouped.agg(F.count("*").alias("_weight")), "histogram"),
        ["_value"],
        by,
        _through=running_sum(weight),
        _count=group_sum(weight),
        _sum=group_sum(weight * value),
    )

    def quantile(q: float) -> Column:
        rank = (count - 1) * q
        lower = F.min(F.when(F.col("_through") > F.floor(rank), value))
        upper = F.min(F.when(F.col("_through") > F.ceil(rank), value))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    mean = F.col("_sum") / count
    sum_of_squares = F.sum(weight * (value - mean) ** 2)
    return histogram.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *[quantile(q).alias(label) for label, q in quantiles.items()],
        F.max(value).alias("max_value"),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    unpivoted = df.unpivot(
        [], [column(name) for name in numeric_cols], "column_name", "value"
    )
    stats = describe_groups(unpivoted, ["column_name"], "value", QUARTILES)
    columns_df = from_columns(
        df.sparkSession, {"column_name": numeric_cols}, build_schema(column_name=TEXT)
    )
    return columns_df.join(stats, "column_name", "left").fillna({"value_count": 0})
