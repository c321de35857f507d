"""Streaming jobs over stored calls: decoded results, hourly success rates and error bursts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from scoreloom.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
    epoch_week_index,
)
from scoreloom.functions.results import is_failed_call, is_success
from scoreloom.operators.checks import Expectations
from scoreloom.operators.decoding import normalize_responses
from scoreloom.operators.filters import filter_present
from scoreloom.plans.replies import DECODED_CALLS_SQL
from scoreloom.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    RESULTS_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from scoreloom.sources.keyed_table import id_range_index
from scoreloom.sources.storage import scratch_tables
from scoreloom.sources.tables import get_column_bounds
from scoreloom.streaming.job import StreamJob, build_update_writer


def first_deliveries(calls: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``call_id`` without a watermark. The on-disk state keeps every ID."""
    return calls.dropDuplicates(["call_id"])


class ResultStream(StreamJob):
    """Appends one decoded result per call, ignoring duplicate deliveries."""

    source_table = "responses"
    _SCHEMA = StructType([*build_schema(call_id=LONG, run_id=LONG), *RESULTS_SCHEMA])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        results_df = first_deliveries(
            normalize_responses(stream_df).select(*self._SCHEMA.names)
        )
        return results_df.writeStream.format("parquet").option(
            "path", f"{self.location}/results"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.location}/results")


STREAM_NORMALIZE_RESPONSES_SQL = f"""
SELECT call_id, run_id, question, answer, tokens, stream, status, http_status
FROM ({DECODED_CALLS_SQL})
"""


def stream_normalize_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the results table from all stored responses."""
    return ResultStream(spark, output).backfill(data_dir)


class SuccessRateStream(StreamJob):
    """Maintains each model's hourly success rate, with an alert when it is below ``minimum``."""

    source_table = "responses"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        minimum: float = Expectations.minimum_success_rate,
    ):
        super().__init__(spark, location)
        self.minimum = minimum
        schema = build_schema(
            model=TEXT,
            hour_start=TIME,
            calls=LONG,
            successes=LONG,
            success_rate=DOUBLE,
            alert=BOOLEAN,
        )
        keys = ["hour_start", "model"]
        self.hours = self.keyed_table(
            "hours", schema, keys, epoch_week_index("hour_start")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        success_rate = F.col("successes") / F.col("calls")
        hourly_df = (
            normalize_responses(filter_present(stream_df, "model"))
            .select("call_id", "model", "sent_at", is_success().alias("succeeded"))
            .transform(first_deliveries)
            .groupBy("model", F.window("sent_at", "1 hour"))
            .agg(
                F.count("*").alias("calls"), F.count_if("succeeded").alias("successes")
            )
            .withColumn("hour_start", F.col("window.start"))
            .withColumns(
                {"success_rate": success_rate, "alert": success_rate < self.minimum}
            )
        )
        return build_update_writer(hourly_df, self.hours.upsert)

    def read(self) -> DataFrame:
        return self.hours.read()


STREAM_SUCCESS_RATE_SQL = f"""
SELECT model, date_trunc('hour', sent_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (status = 'success') AS successes, successes / calls AS success_rate,
       success_rate < 0.75 AS alert
FROM ({DECODED_CALLS_SQL}) WHERE model IS NOT NULL GROUP BY model, hour_start
"""


def stream_success_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the hourly success rates from all stored responses."""
    return SuccessRateStream(spark, output).backfill(data_dir)


class ErrorBurstStream(StreamJob):
    """Sessionizes each model's failed calls into bursts of failures at most ``gap_seconds`` apart.

    Spark's session windows support neither update mode nor distinct run counts, so the job keeps
    its own table of failures. Time is bucketed into slots of ``gap_seconds``. All failures in a slot
    belong to the same burst, so bursts are detected from one row per slot regardless of failure
    volume, and each micro-batch recomputes only the bursts it affects.
    """

    source_table = "responses"

    def __init__(
        self, spark: SparkSession, location: str | None = None, gap_seconds: int = 300
    ):
        super().__init__(spark, location)
        self.pin(gap_seconds=gap_seconds)
        self.gap_seconds = gap_seconds
        failure_schema = build_schema(
            slot=LONG,
            model=TEXT,
            call_id=LONG,
            run_id=LONG,
            sent_at=TIME,
            timed_out=BOOLEAN,
        )
        burst_schema = build_schema(
            model=TEXT,
            first_sent_at=TIME,
            last_sent_at=TIME,
            failures=LONG,
            timeouts=LONG,
            runs=LONG,
        )
        slot_range = id_range_index("slot", 2048)
        week_index = epoch_week_index("last_sent_at")
        self.failures = self.keyed_table(
            "failures", failure_schema, ["slot", "model", "call_id"], slot_range
        )
        self.bursts = self.keyed_table(
            "bursts", burst_schema, ["last_sent_at", "model"], week_index
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        failed_calls_df = filter_present(stream_df, "model").filter(is_failed_call())
        derived_cols = {
            "slot": self._slot("sent_at"),
            "timed_out": F.col("error_kind") == "timeout",
        }
        failures_df = failed_calls_df.withColumns(derived_cols).select(
            *self.failures.schema.names
        )
        return build_update_writer(failures_df, self._apply)

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _slot(self, timestamp_col: str) -> Column:
        return time_bucket_index(timestamp_col, self.gap_seconds)

    def _apply(self, batch_df: DataFrame) -> None:
        with scratch_tables(self.spark) as materialize:
            new_failures_df = materialize(batch_df.distinct())
            self.failures.merge(new_failures_df)
            self._recount(materialize(self._touched_spans(new_failures_df)))

    def _recount(self, spans_df: DataFrame) -> None:
        slots_df = spans_df.select(
            F.explode(F.sequence(self._slot("first"), self._slot("last"))).alias(
                "slot"
            ),
            "model",
            "burst_start",
        ).distinct()
        updated_bursts_df = (
            self.failures.read_matching(slots_df.select("slot", "model"))
            .join(slots_df, ["slot", "model"])
            .groupBy("model", F.col("burst_start").alias("first_sent_at"))
            .agg(
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("failures"),
                F.count_if("timed_out").alias("timeouts"),
                F.count_distinct("run_id").alias("runs"),
            )
        )
        stale_bursts_df = spans_df.filter(~F.col("is_new")).withColumnRenamed(
            "last", "last_sent_at"
        )
        self.bursts.upsert(updated_bursts_df, delete=stale_bursts_df)

    def _touched_spans(self, new_failures_df: DataFrame) -> DataFrame:
        """Return the new slots and the existing bursts they join, with the merged ``burst_start``."""
        new_slots_df = new_failures_df.groupBy("model", "slot").agg(
            F.min("sent_at").alias("first"), F.max("sent_at").alias("last")
        )
        min_sent_at, _ = get_column_bounds(new_failures_df, "sent_at")
        is_candidate = F.col("last_sent_at") >= min_sent_at - F.lit(
            timedelta(seconds=self.gap_seconds)
        )
        bursts_df = self.bursts.read().filter(is_candidate)
        existing_spans_df = bursts_df.select(
            "model", "first_sent_at", "last_sent_at", F.lit(False)
        )
        spans_df = new_slots_df.select(
            "model", "first", "last", F.lit(True).alias("is_new")
        ).union(existing_spans_df)
        model_window = Window.partitionBy("model").orderBy("first")
        max_previous_end = F.max("last").over(
            model_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            micros_between(max_previous_end, "first")
            <= self.gap_seconds * MICROS_PER_SECOND
        )
        return (
            spans_df.withColumn(
                "opening", F.when(is_within_gap, None).otherwise(F.col("first"))
            )
            .withColumn("burst_start", F.max("opening").over(model_window))
            .withColumn(
                "touched",
                F.max("is_new").over(Window.partitionBy("model", "burst_start")),
            )
            .filter("touched")
        )


STREAM_ERROR_BURSTS_SQL = """
WITH failures AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY model ORDER BY sent_at) AS gap
    FROM (SELECT DISTINCT * FROM responses)
    WHERE model IS NOT NULL AND (error_kind IS NOT NULL OR http_status IS DISTINCT FROM 200)
)
SELECT model, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS failures,
       count(*) FILTER (error_kind = 'timeout') AS timeouts, count(DISTINCT run_id) AS runs
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (PARTITION BY model ORDER BY sent_at)
        AS burst
    FROM failures
)
GROUP BY model, burst
"""


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each model's error bursts from all stored calls."""
    return ErrorBurstStream(spark, output).backfill(data_dir)
