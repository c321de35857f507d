"""Concurrency and request rate at the time each call was sent.

A sweep-line algorithm avoids a self-join. Each call emits a +1 event when it starts and a -1
event later, and running sums over these events give both metrics at every timestamp.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import column, is_true
from scoreloom.operators.ordering import running_sum, with_ordered_columns
from scoreloom.sources.storage import materialize


def compute_load_at_send_time(
    calls: DataFrame, by: Sequence[str], window: timedelta, **conditions: Column
) -> DataFrame:
    """Return one row of load metrics per group and distinct ``sent_at`` timestamp.

    ``calls`` counts the calls sent at that timestamp, and each condition's column counts those
    that match it. ``rate`` counts the group's calls in ``(sent_at - window, sent_at]``.
    ``concurrency`` is the maximum seen by any call sent at that timestamp, counting the call
    itself and all others in flight. A call with a null ``ended_at`` does not count toward the
    concurrency of other calls.
    """
    if window <= timedelta(0):
        raise ValueError("the window must have a positive length")
    has_duration = is_true(F.col("ended_at") > F.col("sent_at"))

    def build_event(
        timestamp: Column, in_flight_delta: Column | int, rate_delta: int
    ) -> Column:
        deltas = F.lit(in_flight_delta).alias("_in_flight"), F.lit(rate_delta).alias(
            "_recent"
        )
        return F.struct(timestamp.alias("_at"), *deltas)

    events = F.array(
        build_event(F.col("sent_at"), has_duration.cast("int"), 1),
        build_event(F.when(has_duration, F.col("ended_at")), -1, 0),
        build_event(F.col("sent_at") + F.lit(window), 0, -1),
    )
    is_send = F.col("_recent") == 1
    events_df = calls.select("*", F.inline(events)).filter(F.col("_at").isNotNull())
    deltas_df = events_df.groupBy(*map(column, by), "_at").agg(
        F.count_if(is_send).alias("calls"),
        F.bool_or(is_send & ~has_duration).alias("_uncounted"),
        F.sum("_in_flight").alias("_in_flight"),
        F.sum("_recent").alias("_recent"),
        *[F.count_if(is_send & cond).alias(name) for name, cond in conditions.items()],
    )
    running_sums = {"_open": running_sum("_in_flight"), "rate": running_sum("_recent")}
    load_df = with_ordered_columns(
        materialize(deltas_df, "call_steps"), ["_at"], by, **running_sums
    )
    return load_df.filter("calls > 0").select(
        *map(column, by),
        F.col("_at").alias("sent_at"),
        "calls",
        (F.col("_open") + F.col("_uncounted").cast("long")).alias("concurrency"),
        "rate",
        *conditions,
    )
