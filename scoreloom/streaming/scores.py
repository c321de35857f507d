"""Streaming jobs over scores: incremental report, running totals and sliding-window token usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.functions.clock import epoch_week_index
from scoreloom.functions.numbers import total
from scoreloom.operators.aggregates import groups, mean_max_min
from scoreloom.operators.filters import filter_present
from scoreloom.operators.joins import join_left
from scoreloom.plans.reports import EVAL_REPORT_SQL
from scoreloom.schemas import (
    DOUBLE,
    LONG,
    SCORES_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from scoreloom.sources.deliveries import parse_deliveries
from scoreloom.sources.literals import from_records
from scoreloom.sources.tables import read_table
from scoreloom.streaming.job import StreamJob, build_update_writer


class EvalReportStream(StreamJob):
    """Appends records from incoming score files to a report, enriched with model metadata.

    The report and the quarantine are two partitions of one file sink, so they commit atomically.
    """

    source_table = "eval_files"

    def __init__(
        self, spark: SparkSession, metadata: DataFrame, location: str | None = None
    ):
        super().__init__(spark, location)
        self.metadata = metadata

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sink = (
            self._enrich(stream_df)
            .writeStream.format("parquet")
            .partitionBy("accepted")
        )
        return sink.option("path", f"{self.location}/records")

    def read(self) -> DataFrame:
        return (
            self._stored()
            .filter("accepted")
            .drop("record_no", "reason", "record", "accepted")
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed records seen so far, with their source file and rejection reason."""
        rejected_df = self._stored().filter("NOT accepted")
        return rejected_df.select("file_id", "record_no", "reason", "record")

    def _enrich(self, files_df: DataFrame) -> DataFrame:
        records_df = parse_deliveries(files_df, SCORES_SCHEMA)
        return join_left(records_df, self.metadata, "model", only=F.col("accepted"))

    def _stored(self) -> DataFrame:
        schema = self._enrich(
            from_records(self.spark, [], TABLE_SCHEMAS[self.source_table])
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.location}/records")


STREAM_EVAL_REPORT_SQL = EVAL_REPORT_SQL


def stream_eval_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the enriched report from all delivered score files."""
    metadata_df = read_table(spark, data_dir, "model_meta")
    return EvalReportStream(spark, metadata_df, output).backfill(data_dir)


class ModelStatsStream(StreamJob):
    """Maintains score and token aggregates per model and category, with one state row per pair."""

    source_table = "evals"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        schema = build_schema(
            model=TEXT,
            category=TEXT,
            answers=LONG,
            score_mean=DOUBLE,
            score_max=LONG,
            score_min=LONG,
            passed_count=LONG,
            token_sum=LONG,
        )
        self.totals = self.keyed_table(
            "totals", schema, ["model", "category"], F.lit(0)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = groups(stream_df, self.totals.keys).agg(
            F.count("*").alias("answers"),
            *mean_max_min("score"),
            F.count_if("passed").alias("passed_count"),
            total("tokens").alias("token_sum"),
        )
        return build_update_writer(totals_df, self.totals.upsert)

    def read(self) -> DataFrame:
        return self.totals.read()


STREAM_MODEL_STATS_SQL = """
SELECT model, category, count(*) AS answers, avg(score) AS score_mean, max(score) AS score_max,
       min(score) AS score_min, count(*) FILTER (passed) AS passed_count,
       coalesce(sum(tokens), 0)::BIGINT AS token_sum
FROM evals WHERE model IS NOT NULL AND category IS NOT NULL GROUP BY model, category
"""


def stream_model_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the running totals per model and category from all scores."""
    return ModelStatsStream(spark, output).backfill(data_dir)


class TokenUsageStream(StreamJob):
    """Maintains each model's answer and token counts in 24-hour windows sliding every six hours.

    State grows by four rows per model per day, regardless of the number of answers.
    """

    source_table = "evals"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        schema = build_schema(
            model=TEXT, window_start=TIME, answers=LONG, token_sum=LONG
        )
        keys = ["window_start", "model"]
        self.windows = self.keyed_table(
            "windows", schema, keys, epoch_week_index("window_start")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        usage_df = (
            filter_present(stream_df, "model", "scored_at")
            .groupBy("model", F.window("scored_at", "24 hours", "6 hours"))
            .agg(F.count("*").alias("answers"), total("tokens").alias("token_sum"))
            .withColumn("window_start", F.col("window.start"))
        )
        return build_update_writer(usage_df, self.windows.upsert)

    def read(self) -> DataFrame:
        return self.windows.read()


STREAM_TOKEN_USAGE_SQL = """
SELECT model, window_start, count(*) AS answers, coalesce(sum(tokens), 0)::BIGINT AS token_sum
FROM (
    SELECT model, tokens,
           time_bucket(INTERVAL 6 HOUR, scored_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM evals WHERE model IS NOT NULL AND scored_at IS NOT NULL
)
GROUP BY model, window_start
"""


def stream_token_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each model's sliding-window token usage from all scores."""
    return TokenUsageStream(spark, output).backfill(data_dir)
