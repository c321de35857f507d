"""Counts, sums and grouped statistics. Rows with a null grouping key are excluded from groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.functions.columns import column
from scoreloom.functions.numbers import total
from scoreloom.operators.filters import filter_present
from scoreloom.operators.ordering import (
    list_position,
    rows_before_segment,
    running_count,
    with_ordered_columns,
)
from scoreloom.sources.storage import materialize

_TYPES_BY_KIND = {
    "integer": IntegralType,
    "number": FractionalType,
    "text": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


def groups(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group by the given columns, dropping rows with a null or NaN key."""
    return filter_present(df, *by).groupBy(*map(column, by))


def mean_max_min(col_name: str) -> list[Column]:
    """Build mean, max and min aggregates, with the column name as their alias prefix."""
    return [
        F.avg(column(col_name)).alias(f"{col_name}_mean"),
        F.max(column(col_name)).alias(f"{col_name}_max"),
        F.min(column(col_name)).alias(f"{col_name}_min"),
    ]


def table_shape(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and any extra aggregates."""
    column_count = F.lit(len(df.columns))
    return df.agg(
        F.count("*").alias("row_count"), column_count.alias("column_count"), *extra_aggs
    )


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Return one row with a count per named condition and any extra aggregates, in one scan."""
    return df.agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        *extra_aggs,
    )


def sum_column(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with the sum of a column, or 0 if it has no non-null values."""
    return df.agg(total(col_name).alias(f"{col_name}_sum"))


def group_mean(df: DataFrame, by: Sequence[str], col_name: str) -> DataFrame:
    """Compute the mean of a column per group."""
    return groups(df, by).agg(F.avg(column(col_name)).alias(f"{col_name}_mean"))


def group_stats(df: DataFrame, by: Sequence[str], col_name: str) -> DataFrame:
    """Compute the mean, max, min and non-null count of a column per group."""
    return groups(df, by).agg(
        *mean_max_min(col_name), F.count(column(col_name)).alias(f"{col_name}_count")
    )


def category_stats(scores: DataFrame) -> DataFrame:
    """Compute the mean, max and min score and the number of passing answers per category."""
    passed_count = F.count_if("passed").alias("passed_count")
    return groups(scores, ["category"]).agg(*mean_max_min("score"), passed_count)


def model_stats(scores: DataFrame) -> DataFrame:
    """Compute the mean score and total token usage per model."""
    return groups(scores, ["model"]).agg(
        F.avg("score").alias("score_mean"), total("tokens").alias("token_sum")
    )


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count the rows per value, sorted by descending count with ties broken by value."""
    counts = groups(df, [col_name]).agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), column(col_name))


def distinct_values(df: DataFrame, col_name: str, order_col: str) -> DataFrame:
    """Return a column's distinct values, including null, in order of first appearance."""
    first_col = f"first_{order_col}"
    return (
        df.groupBy(column(col_name))
        .agg(F.min(column(order_col)).alias(first_col))
        .orderBy(column(first_col))
    )


def group_rows(df: DataFrame, by: str, order_col: str) -> DataFrame:
    """Cluster and sort rows by group, adding 1-based ``group_no`` and ``position`` columns.

    ``by`` is a label column such as a category. A large group is split across tasks in contiguous
    segments, and ``after`` is the number of rows in the group that precede a row's segment.
    """
    non_null_df = filter_present(df, by)
    labels_df = (
        non_null_df.select(column(by))
        .distinct()
        .withColumn("group_no", list_position(by))
    )
    ranked_df = with_ordered_columns(
        non_null_df,
        [order_col],
        [by],
        position=running_count(),
        after=rows_before_segment(),
    )
    numbered_df = ranked_df.join(materialize(labels_df, "groups"), by)
    return numbered_df.sortWithinPartitions("group_no", "after", "position")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, kind, non-null count and the table's shape."""

    def get_kind(data_type: DataType) -> str:
        matches = (
            name
            for name, types in _TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        )
        return next(matches, data_type.typeName())

    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(get_kind(field.dataType)).alias("kind"),
            F.count(column(field.name)).alias("non_null"),
        )
        for position, field in enumerate(df.schema)
    ]
    shape_df = table_shape(df, F.array(*profiles).alias("profiles"))
    return shape_df.select(F.inline("profiles"), "row_count", "column_count")
