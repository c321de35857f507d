"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str | Column) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(condition: str | Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(column(condition), F.lit(False))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced.

    Spark does not eliminate common subexpressions across ``when`` branches or inside
    higher-order array functions.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression so filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter. Spark does not inline
    generators, so the expression is wrapped in one that yields exactly one row.
    """
    return F.explode(F.array(value))
