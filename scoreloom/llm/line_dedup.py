"""Per-site boilerplate line removal using only built-in Spark operations.

Lines are shuffled as hashes and counted with map-side partial aggregation. No step collects all
rows of a host: the largest group is a single page. Joins on host or line run between materialized
tables, so Spark can broadcast a small enough side and otherwise split skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind, with_pushdown_barrier
from scoreloom.llm.corpus import null_to_empty
from scoreloom.llm.pages import trimmed, url_host
from scoreloom.sources import storage

DEFAULT_MAX_RATIO = 0.1
DEFAULT_MIN_PAGES = 3


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = DEFAULT_MAX_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Drop lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Lines are trimmed for comparison and counted once per page; blank lines are always kept.

    ``pages`` must have ``page_id``, ``url`` and ``text``; other columns are ignored. Every row
    counts as a page regardless of its id, and produces one row of ``page_id``, ``host``, ``text``,
    ``n_lines`` and ``n_dropped``. Null or empty text has zero lines. Pages without a host are
    returned unchanged.
    """
    lines = F.when(null_to_empty() != "", F.split("text", "\n")).otherwise(F.array())
    page_lines = pages.select(
        "page_id",
        url_host("url").alias("host"),
        with_pushdown_barrier(lines).alias("lines"),
    )
    # The join key need not be unique: rows that share it have the same lines dropped.
    page_lines = page_lines.withColumn(
        "page", F.struct("page_id", F.xxhash64("host", "lines").alias("hash"))
    )
    with storage.scratch_tables(pages.sparkSession) as materialize:
        line_hashes = page_lines.select(
            "page", "host", F.transform("lines", _line_hash).alias("hashes")
        )
        line_hashes = materialize(line_hashes.filter("host != ''"))
        boilerplate = materialize(
            _find_frequent_lines(line_hashes, max_ratio, min_pages, materialize)
        )
        indexed_lines = line_hashes.select(
            "page", "host", F.posexplode("hashes").alias("at", "line")
        )
        matched_lines = indexed_lines.join(boilerplate, ["host", "line"], "semi")
        dropped_by_page = matched_lines.groupBy("page").agg(
            F.collect_set("at").alias("dropped")
        )
        dropped_by_page = storage.materialize(dropped_by_page, "boilerplate")

    dropped_indices = F.coalesce("dropped", F.array())
    kept_indices = F.array_except(F.transform("lines", lambda _, i: i), dropped_indices)
    return page_lines.join(dropped_by_page, "page", "left").select(
        "page_id",
        "host",
        F.array_join(
            F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_indices).cast("long").alias("n_dropped"),
    )


def _line_hash(line: Column) -> Column:
    return bind(
        trimmed(line), lambda content: F.when(content != "", F.xxhash64(content))
    )


def _find_frequent_lines(
    line_hashes: DataFrame,
    max_ratio: float,
    min_pages: int,
    materialize: storage.Materializer,
) -> DataFrame:
    host_counts = materialize(
        line_hashes.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    host_lines = line_hashes.select(
        "host", F.explode(F.array_distinct("hashes")).alias("line")
    ).dropna()
    line_counts = host_lines.groupBy("host", "line").agg(
        F.count("*").alias("line_pages")
    )
    candidates = line_counts.filter(F.col("line_pages") >= min_pages).join(
        host_counts, "host"
    )
    return candidates.filter(F.col("line_pages") / F.col("host_pages") > max_ratio)
