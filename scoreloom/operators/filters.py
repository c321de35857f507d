"""Projections and filters. Missing values never satisfy an equality or threshold comparison."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from scoreloom.functions.columns import column, is_true
from scoreloom.functions.text import is_null_or_empty

HIGH_SCORE_THRESHOLD = 80


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by literal name, without treating dots as nested field access."""
    return df.select(*map(column, names))


def flag_rows(df: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add a condition as a boolean column, treating null as false."""
    return df.withColumn(name, is_true(condition))


def assign_column(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Add or replace a column with an expression or a literal."""
    return df.withColumn(name, F.lit(value))


def filter_threshold(df: DataFrame, name: str, minimum: float) -> DataFrame:
    """Keep rows where the column is at least ``minimum``."""
    return df.filter(column(name) >= minimum).transform(filter_present, name)


def filter_equals(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Keep rows where the column equals ``value``."""
    return df.filter(column(name) == value)


def filter_not_equals(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Return the complement of ``filter_equals``, including rows where the column is null."""
    return df.filter(~is_true(column(name) == value))


def filter_high_passed(
    scores: DataFrame, minimum: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Keep answers that passed and scored at least ``minimum``."""
    return filter_equals(filter_threshold(scores, "score", minimum), "passed", True)


def filter_null_or_empty(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where the column is null or an empty string."""
    return df.filter(is_null_or_empty(name))


def filter_present(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with null or NaN in any named column.

    Unlike ``dropna``, this supports predicate pushdown to the file scan.
    """
    float_cols = {
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    }
    conditions = [column(name).isNotNull() for name in names]
    conditions += [~F.isnan(column(name)) for name in names if name in float_cols]
    return df.filter(reduce(operator.and_, conditions, F.lit(True)))


def parse_condition(df: DataFrame, sql_expr: str) -> Column:
    """Parse a Spark SQL condition such as ``score >= 80 and passed == True``.

    Raises ``ValueError`` eagerly on invalid syntax, an unknown column or a non-boolean result.
    The expression can call any SQL function, so accept it only from users trusted to run Spark
    code.
    """
    try:
        condition = F.expr(sql_expr)
        data_type = df.select(condition).schema[0].dataType
    except AnalysisException as error:
        raise ValueError(
            f"invalid condition {sql_expr!r}: {error.getMessage()}"
        ) from error
    if not isinstance(data_type, BooleanType):
        raise ValueError(
            f"invalid condition {sql_expr!r}: it gives {data_type.simpleString()}"
        )
    return condition


def filter_expr(df: DataFrame, sql_expr: str) -> DataFrame:
    """Keep rows that match a Spark SQL condition."""
    return df.filter(parse_condition(df, sql_expr))


def contains_pattern(name: str, pattern: str) -> Column:
    """Return whether the column contains a match for a case-sensitive Java regular expression."""
    return column(name).rlike(pattern)


def filter_contains(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Keep rows where the column contains a match for the regular expression."""
    return df.filter(contains_pattern(name, pattern))


def match_conditions(
    df: DataFrame, conditions: Sequence[Column], name: str
) -> DataFrame:
    """Apply several filters in one scan, returning one row per input row and matching condition.

    The first output column, ``name``, holds the 1-based index of the condition.
    """
    match_indexes = F.array(
        *[F.when(condition, i) for i, condition in enumerate(conditions, 1)]
    )
    candidates_df = df.filter(reduce(operator.or_, conditions, F.lit(False)))
    matches_df = candidates_df.select(
        F.explode(match_indexes.cast("array<int>")).alias(name), "*"
    )
    return filter_present(matches_df, name)
