"""Streaming jobs over server-sent event lines, which may be interleaved, late or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.functions import replies
from scoreloom.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
)
from scoreloom.functions.columns import bind, with_pushdown_barrier
from scoreloom.operators.prompts import STREAM_TIMEOUT_SECONDS
from scoreloom.plans.replies import ASSEMBLED_REPLY_SQL, CHUNK_FIELDS_SQL
from scoreloom.schemas import BOOLEAN, INT, LONG, TEXT, TIME, build_schema
from scoreloom.sources.keyed_table import id_range_index
from scoreloom.sources.storage import scratch_tables
from scoreloom.streaming.job import StreamJob, build_update_writer

_REPLIES_PER_RANGE = 4096


def _build_segment(
    position: Column, is_done: Column, chunk_count: Column, chunk: Column
) -> Column:
    """Build a reply segment struct: position, end-of-reply flag, chunk count and merged chunk."""
    return F.struct(
        position.alias("place"),
        is_done.alias("done"),
        chunk_count.cast("long").alias("chunks"),
        chunk.alias("chunk"),
    )


def _parse_line_segment(line_no: Column, payload: Column) -> Column:
    is_done = replies.is_end_marker(payload)
    parsed_chunk = F.when(~is_done, replies.parse_chunk(payload))
    segment = bind(
        parsed_chunk,
        lambda chunk: _build_segment(line_no, is_done, chunk.isNotNull(), chunk),
    )
    return F.when(payload.isNotNull(), segment)


def _merge_segments(position: Column, segments: Column) -> Column:
    """Merge segments in position order, up to and including the first that ends the reply."""

    def truncate_after_done(sorted_segments: Column) -> Column:
        before_done = replies.take_until(sorted_segments.done, lambda is_done: is_done)
        return F.slice(sorted_segments, 1, F.size(before_done) + 1)

    return bind(
        bind(F.sort_array(segments), truncate_after_done),
        lambda valid_segments: _build_segment(
            position,
            F.array_contains(valid_segments.done, True),
            F.aggregate(
                valid_segments.chunks, F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
            replies.merge_chunks(
                F.filter(valid_segments.chunk, lambda chunk: chunk.isNotNull())
            ),
        ),
    )


class AnswerStream(StreamJob):
    """Maintains each reply's answer from the lines received so far, updating it for late lines.

    The streaming query is stateless. Parsed lines are stored in a table, from which each micro-batch
    reassembles the affected replies in two stages: first per bounded-size block, so that a very
    long reply is spread across tasks, and then per reply.
    """

    source_table = "stream_lines"

    def __init__(
        self, spark: SparkSession, location: str | None = None, block_lines: int = 1024
    ):
        super().__init__(spark, location)
        self.block_lines = block_lines
        segment_schema = build_schema(
            place=LONG, done=BOOLEAN, chunks=LONG, chunk=replies.CHUNK_SCHEMA
        )
        line_schema = build_schema(stream_id=LONG, piece=segment_schema)
        answer_schema = build_schema(
            stream_id=LONG,
            done=BOOLEAN,
            chunks=LONG,
            decodable=BOOLEAN,
            answer=TEXT,
            tokens=LONG,
        )
        key_range = id_range_index("stream_id", _REPLIES_PER_RANGE)
        self.lines = self.keyed_table(
            "lines", line_schema, line_schema.names, key_range
        )
        self.answers = self.keyed_table(
            "answers", answer_schema, ["stream_id"], key_range
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        replies.allow_duplicate_json_keys(self.spark)
        # Lines without a payload deduplicate to one row per reply, with a null ``piece``.
        segment = _parse_line_segment(
            F.col("line_no").cast("long"), replies.extract_line_payload(F.col("line"))
        )
        return build_update_writer(
            stream_df.select("stream_id", segment.alias("piece")), self._apply
        )

    def read(self) -> DataFrame:
        return self.answers.read()

    def _apply(self, batch_df: DataFrame) -> None:
        with scratch_tables(self.spark) as materialize:
            new_lines_df = materialize(batch_df)
            self.lines.merge(new_lines_df)
            affected_lines_df = self.lines.read_matching(
                new_lines_df.select("stream_id")
            )
            self.answers.upsert(self._assemble(affected_lines_df))

    def _assemble(self, lines_df: DataFrame) -> DataFrame:
        block_index = F.floor(F.zeroifnull("piece.place") / self.block_lines).alias(
            "block"
        )
        chunks = F.filter(F.array("whole.chunk"), lambda chunk: chunk.isNotNull())
        return (
            lines_df.groupBy("stream_id", block_index)
            .agg(F.collect_list("piece").alias("pieces"))
            .withColumn("piece", _merge_segments(F.col("block"), F.col("pieces")))
            .groupBy("stream_id")
            .agg(F.collect_list("piece").alias("pieces"))
            .withColumn(
                "whole",
                with_pushdown_barrier(_merge_segments(F.lit(0), F.col("pieces"))),
            )
            .withColumn("reply", replies.decode_streamed_response(chunks))
            .withColumn("decodable", F.col("reply").isNotNull())
            .select("stream_id", "whole.done", "whole.chunks", "decodable", "reply.*")
        )


STREAM_ASSEMBLE_ANSWERS_SQL = rf"""
WITH ends AS (
    SELECT stream_id,
           min(line_no) FILTER (regexp_full_match(line, 'data: \s*\[DONE\]\s*')) AS end_no
    FROM stream_lines GROUP BY stream_id
), chunks AS (
    SELECT DISTINCT stream_id, line_no AS chunk_no, line[7:] AS doc, {CHUNK_FIELDS_SQL}
    FROM stream_lines JOIN ends USING (stream_id)
    WHERE starts_with(line, 'data: ') AND json_valid(line[7:]) AND (line_no < end_no) IS NOT FALSE
)
SELECT stream_id, end_no IS NOT NULL AS done, count(chunk_no) AS chunks, {ASSEMBLED_REPLY_SQL}
FROM ends LEFT JOIN chunks USING (stream_id) GROUP BY stream_id, end_no
"""


def stream_assemble_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the assembled answers table from all captured lines."""
    return AnswerStream(spark, output).backfill(data_dir)


class StallStream(StreamJob):
    """Tracks stalls: gaps between a reply's consecutive lines that exceed the timeout.

    Time is bucketed into slots of ``timeout_seconds``. A stall cannot fit inside one slot, so the
    job stores only each slot's first and last arrival, plus the start of any stall preceding it.
    Min and max are unaffected by duplicates, so redelivered lines need no deduplication state.
    """

    source_table = "stream_lines"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        timeout_seconds: int = STREAM_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, location)
        self.pin(timeout_seconds=timeout_seconds)
        self.timeout_seconds = timeout_seconds
        arrival_schema = build_schema(received_at=TIME, line_no=INT)
        schema = build_schema(
            stream_id=LONG,
            slot=LONG,
            first=arrival_schema,
            last=TIME,
            silent_since=TIME,
        )
        key_range = id_range_index("stream_id", _REPLIES_PER_RANGE)
        self.slots = self.keyed_table("slots", schema, ["stream_id", "slot"], key_range)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        arrivals_df = stream_df.select(
            "stream_id",
            time_bucket_index("received_at", self.timeout_seconds).alias("slot"),
            F.struct("received_at", "line_no").alias("first"),
            F.col("received_at").alias("last"),
        )
        return build_update_writer(
            arrivals_df, lambda batch_df: self.slots.merge(batch_df, self._with_stalls)
        )

    def read(self) -> DataFrame:
        stalls_df = self.slots.read().filter(F.col("silent_since").isNotNull())
        gap_micros = micros_between("silent_since", F.col("first.received_at")).alias(
            "silent_micros"
        )
        return stalls_df.select(
            "stream_id", "first.line_no", "silent_since", gap_micros
        )

    def _with_stalls(self, arrivals_df: DataFrame) -> DataFrame:
        slots_df = arrivals_df.groupBy("stream_id", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        previous_arrival = F.lag("last").over(
            Window.partitionBy("stream_id").orderBy("slot")
        )
        gap_micros = micros_between(previous_arrival, F.col("first.received_at"))
        is_stalled = gap_micros > self.timeout_seconds * MICROS_PER_SECOND
        return slots_df.withColumn("silent_since", F.when(is_stalled, previous_arrival))


STREAM_STALLED_REPLIES_SQL = """
SELECT stream_id, line_no,
       lag(received_at) OVER (PARTITION BY stream_id ORDER BY received_at, line_no) AS silent_since,
       epoch_us(received_at) - epoch_us(silent_since) AS silent_micros
FROM (SELECT DISTINCT * FROM stream_lines) QUALIFY silent_micros > 60000000
"""


def stream_stalled_replies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the stalls table from all captured lines."""
    return StallStream(spark, output).backfill(data_dir)
