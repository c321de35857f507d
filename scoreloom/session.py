"""SparkSession setup, recommended configuration and runtime helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One model or prompt can account for a third of a table; that skew justifies an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which makes parsing wide files many times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming and model fitting repeat the same plans, so keep generated code cached and shared.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("scoreloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of the context.

    Concurrent jobs may exit their contexts in any order. The most recent active override takes
    precedence, and the original value is restored when the last context exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_temporary_setting(spark, name, value))
        yield


@contextmanager
def _temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    # Stored on the session: module state is pickled with task closures, and locks are unpicklable.
    lock, overrides = vars(spark).setdefault("_scoreloom_settings", (Lock(), {}))
    token = object()
    with lock:
        values = overrides.get(name) or {"own": spark.conf.get(name, None)}
        spark.conf.set(name, value)
        overrides[name] = values | {token: value}
    try:
        yield
    finally:
        with lock:
            del overrides[name][token]
            *earlier_values, latest_value = overrides[name].values()
            if not earlier_values:
                del overrides[name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished.

    This keeps task slots busy while one action waits on straggler tasks.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
