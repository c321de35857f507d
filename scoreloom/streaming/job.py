"""Shared file source, checkpoint, trigger and backfill logic for streaming jobs."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.session import get_task_slots
from scoreloom.sources import storage
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.sources.streams import (
    MAX_FILES_PER_BATCH,
    await_termination,
    start_stream,
    read_table_stream,
)
from scoreloom.sources.tables import read_table, table_path
from scoreloom.sources.versions import resolve_output_location


def build_update_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch to an idempotent function."""
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one location.

    Restarting with the same location resumes from the checkpoint. An interrupted micro-batch is
    replayed, so every job's writes are idempotent.
    """

    source_table: str

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = resolve_output_location(spark, location, type(self).__name__)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the transformation and sink for a stream with the source table's schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def watch(
        self, source_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> DataFrame:
        """Read a directory of Parquet files as a stream with the source table's schema."""
        return read_table_stream(
            self.spark, source_dir, TABLE_SCHEMAS[self.source_table], files_per_batch
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query at an interval such as ``"1 minute"``, or process only available data."""
        return start_stream(
            self.spark,
            self.writer(stream_df),
            f"{self.location}/checkpoint",
            trigger_interval,
        )

    def backfill(self, data_dir: str, num_batches: int = 3) -> DataFrame:
        """Stream the stored source table through the job, and return the result.

        Rerunning with the same location processes only the files added since the previous run.
        """
        source_dir = table_path(data_dir, self.source_table)
        if self._reads_a_copy(source_dir, num_batches):
            source_dir = self._split_into_inbox(
                data_dir, num_batches * get_task_slots(self.spark)
            )
        files_per_batch = min(
            math.ceil(self._count_files(source_dir) / num_batches), MAX_FILES_PER_BATCH
        )
        await_termination(self.start(self.watch(source_dir, max(files_per_batch, 1))))
        return self.read()

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], key_range: Column
    ) -> KeyedTable:
        """Return a keyed table stored under the job's location."""
        return KeyedTable(
            self.spark, f"{self.location}/{name}", schema, keys, key_range
        )

    def pin(self, **settings: int) -> None:
        """Persist the settings the stored tables depend on, and raise if they have changed."""
        path = f"{self.location}/settings.json"
        requested_json = json.dumps(settings)
        if not storage.exists(self.spark, path):
            storage.create_text_file(self.spark, path, requested_json)
        elif (stored_json := storage.read_text(self.spark, path)) != requested_json:
            raise ValueError(
                f"{self.location} was built with {stored_json}, not {requested_json}"
            )

    def _count_files(self, table_dir: str) -> int:
        """Count a table's data files across all partition directories."""
        table_df = self.spark.read.schema(TABLE_SCHEMAS[self.source_table]).parquet(
            table_dir
        )
        return len(table_df._jdf.inputFiles())

    def _reads_a_copy(self, source_dir: str, num_batches: int) -> bool:
        """Return whether to read from a staged copy of the source, split into more files.

        Micro-batches consist of whole files, so a table with too few files must be split. The
        decision persists across restarts.
        """
        if storage.exists(self.spark, f"{self.location}/inbox"):
            return True
        has_checkpoint = storage.exists(self.spark, f"{self.location}/checkpoint")
        return not has_checkpoint and self._count_files(source_dir) < num_batches

    def _split_into_inbox(self, data_dir: str, num_files: int) -> str:
        staging_dir = f"{self.location}/inbox"
        row_count = read_table(self.spark, data_dir, self.source_table).count()
        stream_df = self.watch(table_path(data_dir, self.source_table))
        writer = stream_df.writeStream.format("parquet")
        writer.options(
            path=staging_dir, maxRecordsPerFile=math.ceil(row_count / num_files)
        )
        await_termination(start_stream(self.spark, writer, f"{staging_dir}_checkpoint"))
        return staging_dir
