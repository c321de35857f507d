"""Chat service metrics: errors, latency, token spend, outages, pacing and peak load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.functions.clock import MICROS_PER_SECOND, micros_between
from scoreloom.functions.columns import is_true
from scoreloom.functions.numbers import total
from scoreloom.functions.results import HTTP_RATE_LIMITED, is_failed_call, is_success
from scoreloom.operators.aggregates import groups
from scoreloom.operators.call_load import compute_load_at_send_time
from scoreloom.operators.filters import filter_present, filter_threshold
from scoreloom.operators.inference import Pacing
from scoreloom.operators.ordering import lag_value, running_count, with_ordered_columns
from scoreloom.operators.quantiles import describe_groups
from scoreloom.plans.inputs import read_decoded_calls
from scoreloom.plans.replies import ANSWERED_CALLS_SQL, DECODED_CALLS_SQL
from scoreloom.sources.storage import materialize
from scoreloom.sources.tables import read_table

_SEND_ORDER = ["sent_at", "call_id"]


def _read_distinct_calls(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read deduplicated calls with ``call_id`` and the given columns, skipping response bodies."""
    return (
        read_table(spark, data_dir, "responses").select("call_id", *columns).distinct()
    )


CALL_ERROR_BREAKDOWN_SQL = """
SELECT *, calls / sum(calls) OVER (PARTITION BY model, streamed) AS share
FROM (
    SELECT model, stream IS TRUE AS streamed,
           coalesce(error_kind, 'http_' || http_status, 'no_code') AS outcome,
           count(DISTINCT call_id) AS calls, count(DISTINCT run_id) AS runs
    FROM responses WHERE model IS NOT NULL GROUP BY ALL
)
"""


def call_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and shares by model, streaming mode and HTTP status or transport error."""
    status_label = F.concat(F.lit("http_"), F.col("http_status").cast("string"))
    outcome = F.coalesce("error_kind", status_label, F.lit("no_code")).alias("outcome")
    streamed = is_true("stream").alias("streamed")
    calls = _read_distinct_calls(spark, data_dir, "run_id", "model", streamed, outcome)
    counts = groups(calls, ["model", "streamed", "outcome"]).agg(
        F.count("*").alias("calls"), F.count_distinct("run_id").alias("runs")
    )
    mode_total = F.sum("calls").over(Window.partitionBy("model", "streamed"))
    return counts.withColumn("share", F.col("calls") / mode_total)


CALL_LATENCY_SQL = f"""
SELECT model, stream IS TRUE AS streamed, count(*) AS calls, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds
FROM (
    SELECT *, (epoch_us(ended_at) - epoch_us(sent_at)) / 1e6 AS seconds FROM ({ANSWERED_CALLS_SQL})
)
WHERE model IS NOT NULL AND seconds >= 0 GROUP BY ALL
"""


def call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles of answered calls, per model and streaming mode."""
    seconds = micros_between("sent_at", "ended_at") / MICROS_PER_SECOND
    latency = F.when(~is_failed_call(), seconds).alias("seconds")
    calls = _read_distinct_calls(
        spark, data_dir, "model", is_true("stream").alias("streamed"), latency
    )
    valid_calls = filter_threshold(filter_present(calls, "model"), "seconds", 0)
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95}
    return describe_groups(
        valid_calls, ["model", "streamed"], "seconds", quantiles
    ).select(
        "model",
        "streamed",
        F.col("value_count").alias("calls"),
        F.col("mean").alias("mean_seconds"),
        *quantiles,
        F.col("max_value").alias("max_seconds"),
    )


TOKEN_SPEND_SQL = f"""
SELECT *, (sum(token_sum) OVER (PARTITION BY model ORDER BY call_date))::BIGINT AS running_tokens
FROM (
    SELECT model, sent_at::DATE AS call_date, count(*) AS calls,
           count(*) FILTER (status = 'success') AS successes,
           count(*) FILTER (status = 'success' AND coalesce(tokens, 0) = 0) AS unmetered,
           coalesce(sum(tokens), 0)::BIGINT AS token_sum
    FROM ({DECODED_CALLS_SQL}) WHERE model IS NOT NULL GROUP BY ALL
)
"""


def token_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative tokens per model, and count successes that reported no tokens."""
    calls = read_decoded_calls(spark, data_dir, "model", "sent_at", "status", "tokens")
    dated_calls = calls.withColumn("call_date", F.col("sent_at").cast("date"))
    daily_totals = groups(dated_calls, ["model", "call_date"]).agg(
        F.count("*").alias("calls"),
        F.count_if(is_success()).alias("successes"),
        F.count_if(is_success() & (F.zeroifnull("tokens") == 0)).alias("unmetered"),
        total("tokens").alias("token_sum"),
    )
    cumulative_window = Window.partitionBy("model").orderBy("call_date")
    return daily_totals.withColumn(
        "running_tokens", F.sum("token_sum").over(cumulative_window)
    )


FAILURE_STREAKS_SQL = """
WITH calls AS (
    SELECT *, error_kind IS NOT NULL OR http_status IS DISTINCT FROM 200 AS failed,
           row_number() OVER (PARTITION BY run_id ORDER BY sent_at, call_id) AS place,
           count(*) OVER (PARTITION BY run_id) AS run_size
    FROM (SELECT DISTINCT * FROM responses)
)
SELECT run_id, arg_min(call_id, place) AS first_call_id, arg_max(call_id, place) AS last_call_id,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS calls,
       max(place) < max(run_size) AS recovered
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY place) AS streak
    FROM calls WHERE failed
)
GROUP BY run_id, streak HAVING count(*) >= 3
"""


def failure_streaks(
    spark: SparkSession, data_dir: str, min_calls: int = 3
) -> DataFrame:
    """Find outages (consecutive failed calls within a run) and whether the run recovered."""
    calls = _read_distinct_calls(
        spark, data_dir, "run_id", "sent_at", is_failed_call().alias("failed")
    )
    failed = F.col("failed")
    counted = with_ordered_columns(
        materialize(calls, "calls"),
        _SEND_ORDER,
        ["run_id"],
        answered=running_count(~failed),
    )
    # Gaps and islands: a streak and the call that ends it share a count of prior answered calls.
    streak_id = F.col("answered") - F.when(failed, 0).otherwise(1)
    failure_key = F.when(failed, F.struct(*_SEND_ORDER))
    first_failure = F.min(failure_key)
    last_failure = F.max(failure_key)
    streaks = counted.groupBy("run_id", streak_id.alias("streak")).agg(
        first_failure.call_id.alias("first_call_id"),
        last_failure.call_id.alias("last_call_id"),
        first_failure.sent_at.alias("first_sent_at"),
        last_failure.sent_at.alias("last_sent_at"),
        F.count_if(failed).alias("calls"),
        F.bool_or(~failed).alias("recovered"),
    )
    return filter_threshold(streaks, "calls", max(min_calls, 1)).drop("streak")


PACING_AUDIT_SQL = """
SELECT run_id, count(*) AS calls, count(pause) AS known_pauses,
       count(*) FILTER (pause < 500000) AS short_pauses, min(pause) AS min_pause_micros,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status = 429 AND pause < 500000) AS limited_after_short
FROM (
    SELECT *, epoch_us(sent_at)
        - lag(epoch_us(ended_at)) OVER (PARTITION BY run_id ORDER BY sent_at, call_id) AS pause
    FROM (SELECT DISTINCT * FROM responses)
)
GROUP BY run_id
"""


def pacing_audit(
    spark: SparkSession, data_dir: str, pause: float = Pacing.pause
) -> DataFrame:
    """Count each run's pauses shorter than ``pause`` and the rate-limited calls following them."""
    is_rate_limited = (F.col("http_status") == HTTP_RATE_LIMITED).alias("limited")
    calls = _read_distinct_calls(
        spark, data_dir, "run_id", "sent_at", "ended_at", is_rate_limited
    )
    lagged = with_ordered_columns(
        materialize(calls, "calls"),
        _SEND_ORDER,
        ["run_id"],
        idle_since=lag_value("ended_at"),
    )
    pause_micros = micros_between("idle_since", "sent_at")
    is_short_pause = pause_micros < round(pause * MICROS_PER_SECOND)
    return lagged.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count(pause_micros).alias("known_pauses"),
        F.count_if(is_short_pause).alias("short_pauses"),
        F.min(pause_micros).alias("min_pause_micros"),
        F.count_if("limited").alias("rate_limited"),
        F.count_if(F.col("limited") & is_short_pause).alias("limited_after_short"),
    )


PEAK_CALL_LOAD_SQL = """
WITH calls AS (
    SELECT DISTINCT call_id, model, sent_at, ended_at, http_status = 429 AS limited
    FROM responses WHERE model IS NOT NULL
), loads AS (
    SELECT *, 1 + (
        SELECT count(*) FROM calls o
        WHERE o.model = c.model AND o.call_id <> c.call_id
          AND o.sent_at <= c.sent_at AND o.ended_at > c.sent_at
    ) AS concurrency, (
        SELECT count(*) FROM calls o
        WHERE o.model = c.model
          AND o.sent_at <= c.sent_at AND o.sent_at > c.sent_at - INTERVAL 60 SECOND
    ) AS rate
    FROM calls c
)
SELECT model, sent_at::DATE AS call_date, count(*) AS calls, max(concurrency) AS peak_concurrency,
       max(rate) AS peak_rate, first(sent_at ORDER BY rate DESC, sent_at) AS peak_rate_at,
       count(*) FILTER (limited) AS rate_limited, avg(rate) FILTER (limited) AS limited_rate_mean
FROM loads GROUP BY ALL
"""


def peak_call_load(
    spark: SparkSession, data_dir: str, window_seconds: float = 60
) -> DataFrame:
    """Return each model's daily peak concurrency and calls per sliding window, across all runs.

    ``limited_rate_mean`` is the mean call rate at which calls were rate limited, which approximates
    the service's limit. Calls sent before midnight can count towards the next day's peaks.
    """
    is_rate_limited = (F.col("http_status") == HTTP_RATE_LIMITED).alias("limited")
    calls = _read_distinct_calls(
        spark, data_dir, "model", "sent_at", "ended_at", is_rate_limited
    )
    valid_calls = filter_present(calls, "model")
    window = timedelta(seconds=window_seconds)
    load = compute_load_at_send_time(
        valid_calls, ["model"], window, refused=F.col("limited")
    )
    rate = F.col("rate")
    limited_count = F.col("refused")
    limited_rate_mean = F.try_divide(
        F.sum(rate.cast("double") * limited_count), F.sum(limited_count)
    )
    return load.groupBy("model", F.col("sent_at").cast("date").alias("call_date")).agg(
        F.sum("calls").alias("calls"),
        F.max("concurrency").alias("peak_concurrency"),
        F.max(rate).alias("peak_rate"),
        F.min(F.struct(-rate, "sent_at"))["sent_at"].alias("peak_rate_at"),
        F.sum(limited_count).alias("rate_limited"),
        limited_rate_mean.alias("limited_rate_mean"),
    )
