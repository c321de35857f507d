"""Sums, ratios and percentages that handle empty input and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import column


def total(value: str | Column) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column(value)), F.lit(0))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(column(numerator), column(denominator)), F.lit(0.0))


def format_percent(ratio: str | Column) -> Column:
    """Format a ratio as a percentage with one decimal, rounding half to even (1/16 is ``6.2%``)."""
    formatted = F.format_number(column(ratio) * 100, 1)
    return F.concat(F.replace(formatted, F.lit(",")), F.lit("%"))
