"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import column

MICROS_PER_SECOND = 1_000_000


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the exact difference in microseconds, negative if ``end`` precedes ``start``."""
    seconds = (column(end) - column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def time_bucket_index(timestamp: str | Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    width = bucket_seconds * MICROS_PER_SECOND
    micros = micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday of the week containing the timestamp."""
    day = column(timestamp).cast("date")
    return F.date_sub(day, F.weekday(day))


def epoch_week_index(timestamp: str | Column) -> Column:
    """Return the index of a timestamp's seven-day bucket, counted from the Unix epoch."""
    return time_bucket_index(timestamp, 7 * 24 * 3600)
