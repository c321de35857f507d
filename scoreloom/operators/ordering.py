"""Skew-tolerant row numbers, running sums and lag values over groups of any size.

A plain window sends a whole group to one task. This module samples the input to find oversized
groups and splits them into consecutive segments. The window runs within each segment, and one
summary row per segment carries the result across segment boundaries. Sampling only affects
partitioning; the results are exact.

The input is scanned more than once, mostly for its key columns alone. Materialize it first if it
is expensive to compute or non-deterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreloom.functions.columns import column, with_pushdown_barrier
from scoreloom.session import get_shuffle_partitions

SEGMENT_ROWS_SETTING = "spark.scoreloom.maxSegmentRows"

_DEFAULT_SEGMENT_ROWS = 4_000_000
_MAX_SEGMENTS = 32_768
_MAX_BOUNDARY_BYTES = 4 * 1024 * 1024
_SAMPLES_PER_SEGMENT = 24


@dataclass(frozen=True)
class OrderedColumn:
    """Specification for computing an order-dependent column segment by segment.

    ``within`` computes the local value over one segment's window. ``summary`` aggregates a segment
    to one value, given the sort key. ``across`` computes each segment's carryover from a window
    over the group's summaries, and ``combine`` merges the carryover into the local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_sum(value: Column, window: WindowSpec, end: int) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, end))


def running_sum(value: str | Column) -> OrderedColumn:
    """Sum the non-null values up to and including each row."""
    return OrderedColumn(
        within=lambda window: _cumulative_sum(column(value), window, Window.currentRow),
        summary=lambda _: F.sum(column(value)),
        across=lambda sums, window: _cumulative_sum(sums, window, -1),
        combine=lambda local, carryover: F.zeroifnull(local) + F.zeroifnull(carryover),
    )


def running_count(condition: Column | None = None) -> OrderedColumn:
    """Count the rows up to and including each row, optionally only those matching ``condition``."""
    return running_sum(F.lit(1) if condition is None else F.when(condition, 1))


def rows_before_segment() -> OrderedColumn:
    """Count the group's rows preceding each row's segment. A segment never spans partitions."""
    return replace(running_count(), within=lambda _: F.lit(0).cast("long"))


def group_sum(value: str | Column) -> OrderedColumn:
    """Sum the values over each row's entire group."""
    return OrderedColumn(
        within=lambda window: _cumulative_sum(
            column(value), window, Window.unboundedFollowing
        ),
        summary=lambda _: F.sum(column(value)),
        across=lambda sums, window: _cumulative_sum(
            sums, window, Window.unboundedFollowing
        ),
        combine=lambda local, group_total: F.coalesce(group_total, local),
    )


def lag_value(value: str | Column) -> OrderedColumn:
    """Return the previous row's value, or null for the first row of a group."""
    # Wrap the value in a struct to distinguish a null previous value from no previous row.
    wrapped = F.struct(column(value).alias("value"))
    return OrderedColumn(
        within=lambda window: F.lag(wrapped).over(window),
        summary=lambda sort_key: F.max_by(wrapped, sort_key),
        across=lambda last_values, window: F.lag(last_values).over(window),
        combine=lambda local, carryover: F.coalesce(local, carryover)["value"],
    )


def with_ordered_columns(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    **specs: OrderedColumn,
) -> DataFrame:
    """Add columns that depend on the row order within each group.

    Rows sort ascending with nulls first, and null keys form their own group. Rows that tie on
    ``order_by`` stay in one segment, so it should end with a unique tiebreaker column.
    """
    sort_key = _sort_key(order_by, by)
    group_cols = [column(name) for name in by]
    boundaries = _choose_segment_boundaries(df, sort_key, group_cols)
    if not len(boundaries):
        window = Window.partitionBy(*group_cols).orderBy(*map(column, order_by))
        return df.withColumns(
            {
                name: spec.combine(spec.within(window), F.lit(None))
                for name, spec in specs.items()
            }
        )

    segmented = _assign_segments(df, sort_key, len(by), boundaries)
    partitioned, segment_window = repartition_chunks(
        segmented, by, "_segment", order_by, get_shuffle_partitions(df.sparkSession)
    )
    local_df = partitioned.withColumns(
        {name: spec.within(segment_window) for name, spec in specs.items()}
    )
    # Safe to broadcast: at most two rows per boundary, and at most about _MAX_SEGMENTS boundaries.
    carryover = F.broadcast(
        _compute_segment_carryover(segmented, sort_key, group_cols, specs)
    )
    joined = local_df.join(
        carryover, F.struct(*group_cols, "_segment") == F.col("_group"), "left"
    )
    return joined.withColumns(
        {
            name: spec.combine(column(name), F.col("_carried")[name])
            for name, spec in specs.items()
        }
    ).drop("_task", "_segment", "_is_cut", "_group", "_carried")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    start: int = 0,
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers within each group, or across the whole table."""
    counted = with_ordered_columns(df, order_by, by, _count=running_count())
    return counted.withColumn(name, F.col("_count") + (start - 1)).drop("_count")


def compute_chunk_boundaries(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], chunk_size: int
) -> pa.Table | None:
    """Return the first sort ``key`` and id (``piece``) of each chunk of ``chunk_size`` rows.

    Groups are chunked separately. Only sort keys are shuffled, and the driver collects one per
    chunk. Returns None if first or last rows of chunks tie, since the keys may then be ambiguous.
    """
    position = F.col("_place")
    numbered = number_rows(df, order_by, by, name="_place")
    boundary_rows = numbered.filter((position % chunk_size).isin(0, chunk_size - 1))
    keys = boundary_rows.groupBy(_sort_key(order_by, by).alias("key")).agg(
        F.floor(F.max(position) / chunk_size).alias("piece"),
        F.bool_or(position % chunk_size == 0).alias("is_start"),
        (F.count("*") > 1).alias("is_tied"),
    )
    boundaries = keys.filter("is_start OR is_tied").orderBy("key").toArrow()
    return (
        None
        if any(boundaries["is_tied"].to_pylist())
        else boundaries.select(["key", "piece"])
    )


def with_chunk_ids(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    boundaries: pa.Table,
    name: str,
) -> DataFrame:
    """Add chunk ids from ``compute_chunk_boundaries`` without a shuffle. Unlisted groups get 0."""
    segmented = _assign_segments(
        df, _sort_key(order_by, by), len(by), boundaries["key"].combine_chunks()
    )
    chunk_lookup = pa.table(
        {"_segment": range(1, len(boundaries) + 1), name: boundaries["piece"]}
    )
    joined = segmented.join(
        F.broadcast(df.sparkSession.createDataFrame(chunk_lookup)), "_segment", "left"
    )
    chunk_id = F.when(F.col("_is_cut"), column(name)).otherwise(0)
    return joined.withColumn(name, chunk_id).drop("_segment", "_is_cut")


def list_position(*order_by: str | Column) -> Column:
    """Return 1-based row numbers for a small table, such as one row per model or category.

    Sorts in a single partition. Use ``number_rows`` for tables that grow with answers or calls.
    """
    return F.row_number().over(Window.orderBy(*map(column, order_by))).cast("long")


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, using a per-partition top-N instead of a global sort."""
    return df.orderBy(*map(column, order_by)).limit(n)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: Sequence[str | Column]
) -> DataFrame:
    """Return the top row per key, descending with nulls last. Only local top rows are shuffled."""
    window = Window.partitionBy(*map(column, keys)).orderBy(
        *[column(c).desc() for c in rank_by]
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def sort_by_group_keys(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort an aggregated result by its keys for reporting, with strings in code point order."""
    return summary.orderBy(*map(column, keys))


def repartition_chunks(
    df: DataFrame,
    by: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    num_partitions: int,
) -> tuple[DataFrame, WindowSpec]:
    """Partition each group's chunks round-robin, and return the result with a per-chunk window.

    Hash partitioning a few large chunks would give some partitions several and leave others empty.
    Without grouping columns, chunk 0 goes to the first partition.
    """
    offset = F.hash(*map(column, by)) if by else F.lit(0)
    partition_id = F.pmod(
        offset + column(chunk_col).cast("long"), F.lit(num_partitions)
    ).cast("int")
    # Recompute the partition id after the shuffle to keep it out of the shuffled rows.
    partitioned = df.repartitionById(num_partitions, partition_id).withColumn(
        "_task", partition_id
    )
    return partitioned, Window.partitionBy(
        "_task", *map(column, by), chunk_col
    ).orderBy(*map(column, order_by))


def _sort_key(order_by: Sequence[str], by: Sequence[str]) -> Column:
    return F.struct(
        *[column(name).alias(f"k{i}") for i, name in enumerate([*by, *order_by])]
    )


def _choose_segment_boundaries(
    df: DataFrame, sort_key: Column, group_cols: list[Column]
) -> pa.Array:
    """Return the ordered sort keys that split large groups into segments of similar size."""
    spark, row_count = df.sparkSession, df.count()
    max_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(_DEFAULT_SEGMENT_ROWS)))
    target_rows = max(
        row_count // (2 * get_shuffle_partitions(spark)), _SAMPLES_PER_SEGMENT
    )
    segment_rows = max(min(target_rows, max_rows), row_count // _MAX_SEGMENTS + 1)
    step = min(_SAMPLES_PER_SEGMENT, segment_rows)
    keys = df.select(*group_cols, sort_key.alias("_key"))
    sample = keys.sample(fraction=step / segment_rows, seed=0)
    # Downsample long keys further. This caps the boundaries at about _MAX_BOUNDARY_BYTES and the
    # sample at _SAMPLES_PER_SEGMENT times that, regardless of table size.
    bytes_per_boundary = _MAX_BOUNDARY_BYTES * segment_rows / max(row_count, 1)
    sample = sample.filter(
        F.rand(1) * F.octet_length(F.to_json("_key")) <= bytes_per_boundary
    )
    keys_by_group = sample.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("_key")).alias("_keys")
    )
    boundary_keys = F.filter(
        "_keys", lambda _, index: (index > 0) & (index % step == 0)
    )
    boundaries = keys_by_group.select(F.explode(boundary_keys).alias("_key"))
    return (
        boundaries.agg(F.sort_array(F.collect_list("_key")).alias("cuts"))
        .toArrow()["cuts"][0]
        .values
    )


def _assign_segments(
    df: DataFrame, sort_key: Column, width: int, boundaries: pa.Array
) -> DataFrame:
    """Add ``_segment`` (boundaries at or before the row) and ``_is_cut`` (its group is split).

    The first ``width`` fields of the sort key are the group key.
    """
    segmented = df.withColumns({"_key": sort_key, "_segment": F.lit(0)})
    # A scalar subquery ships the boundaries compactly; a literal would bloat the query plan.
    boundary_table = pa.table(
        {"cuts": pa.ListArray.from_arrays([0, len(boundaries)], boundaries)}
    )
    boundary_schema = segmented.select(F.array("_key").alias("cuts")).schema
    boundary_array = df.sparkSession.createDataFrame(
        boundary_table, boundary_schema
    ).scalar()
    key, segment = F.col("_key"), F.col("_segment")
    # Binary search, unrolled so that it stays in generated code.
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = segment + (1 << bit)
        should_advance = F.get(boundary_array, candidate - 1) <= key
        segmented = segmented.withColumn(
            "_segment", F.when(should_advance, candidate).otherwise(segment)
        )
    segmented = segmented.withColumn("_segment", with_pushdown_barrier(segment))

    def is_same_group(boundary: Column) -> Column:
        matches = boundary.isNotNull()
        for i in range(width):
            matches &= boundary[f"k{i}"].eqNullSafe(key[f"k{i}"])
        return matches

    is_split = is_same_group(F.get(boundary_array, segment - 1)) | is_same_group(
        F.get(boundary_array, segment)
    )
    return segmented.withColumn("_is_cut", is_split).drop("_key")


def _compute_segment_carryover(
    segmented: DataFrame,
    sort_key: Column,
    group_cols: list[Column],
    specs: dict[str, OrderedColumn],
) -> DataFrame:
    """For each segment of a split group, compute the carryover from the group's other segments."""
    summary = F.struct(
        *[spec.summary(sort_key).alias(name) for name, spec in specs.items()]
    )
    grouped = segmented.filter("_is_cut").groupBy("_is_cut", *group_cols, "_segment")
    window = Window.partitionBy("_is_cut", *group_cols).orderBy("_segment")
    carryover_cols = [
        spec.across(F.col("_own")[name], window).alias(name)
        for name, spec in specs.items()
    ]
    return grouped.agg(summary.alias("_own")).select(
        F.struct(*group_cols, "_segment").alias("_group"),
        F.struct(*carryover_cols).alias("_carried"),
    )
