"""Structured Streaming helpers for Parquet sources and queries with RocksDB-backed state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scoreloom.session import temporary_settings
from scoreloom.sources import storage

MAX_FILES_PER_BATCH = 1000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Arbitrarily late rows are accepted, so state never expires and must be kept off the JVM heap.
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one cache across an executor's state stores, and disable disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream."""
    if storage.is_file(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    # By default Spark ignores a file that is moved in more than a week after it was written.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if unset.

    State is stored in RocksDB unless the session explicitly configures another provider.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _ROCKSDB_SETTINGS.items()
    }
    # A query copies the session's settings at startup, so a temporary override is enough.
    with temporary_settings(spark, settings):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
