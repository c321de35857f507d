from datetime import datetime
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.operators import ordering
from scoreloom.operators.ordering import SEGMENT_ROWS_SETTING
from tests.support import assert_same_rows, make_df, physical_plan, rows

ROW_STRATEGY = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "", "🙂", "Ｑ", None]),
    st.none()
    | st.integers(0, 3).map(lambda micros: datetime(2025, 3, 9, 2, 30, 0, micros)),
    st.none() | st.integers(-5, 5),
)


@pytest.mark.parametrize("segment_rows", [1, 7, 10**6])
@given(values=st.lists(ROW_STRATEGY, min_size=60, max_size=200))
def test_ordered_columns_are_independent_of_segment_size(
    spark, configure, segment_rows, values
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    records = [
        (key, time, row_id, value) for row_id, (key, time, value) in enumerate(values)
    ]
    result_df = ordering.with_ordered_columns(
        make_df(
            spark, "`a.key` string, time timestamp_ntz, id long, value long", records
        ),
        ["time", "id"],
        ["a.key"],
        place=ordering.running_count(),
        so_far=ordering.running_sum("value"),
        size=ordering.group_sum(F.lit(1)),
        before=ordering.lag_value("value"),
    )

    expected = []
    sorted_records = sorted(
        records, key=lambda row: (repr(row[0]), row[1] or datetime.min, row[2])
    )
    for _, group_rows in groupby(sorted_records, key=lambda row: row[0]):
        group = list(group_rows)
        running_sums = accumulate(row[3] or 0 for row in group)
        lag_values = [None, *(row[3] for row in group)]
        for row_number, (row, running_sum, lag_value) in enumerate(
            zip(group, running_sums, lag_values), 1
        ):
            expected.append((*row, row_number, running_sum, len(group), lag_value))
    assert_same_rows(result_df, expected)


def test_global_row_numbers_have_no_gaps(spark):
    ids = [-(2**63), *range(0, 3000, 3), 2**63 - 1]
    df = make_df(spark, "id long", [(i,) for i in reversed(ids)])
    numbered_df = ordering.number_rows(df, ["id"], start=1)
    assert_same_rows(
        numbered_df, [(i, row_number) for row_number, i in enumerate(ids, 1)]
    )


def test_ties_get_consecutive_row_numbers(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 2)
    df = make_df(spark, "id long", [(1,)] * 9 + [(0,)])
    assert_same_rows(
        ordering.number_rows(df, ["id"]), [(min(i, 1), i) for i in range(10)]
    )


def test_skewed_key_is_split_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    numbered_df = ordering.number_rows(
        spark.range(200_000).withColumn("key", key), ["id"], ["key"]
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("position") >= 0)
    )
    assert max(size for _, size in rows(partition_sizes_df)) < 200_000 / 8


def test_small_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(10_000).withColumn("key", F.col("id") % 1000)
    plan = physical_plan(ordering.number_rows(df, ["id"], ["key"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_head_rows_and_group_keys_sort_by_code_point(spark):
    df = make_df(spark, "name string", [("🙂",), ("b",), ("Ｑ",), ("B",)])
    assert rows(ordering.head_rows(df, ["name"], 2)) == [("B",), ("b",)]
    assert rows(ordering.sort_by_group_keys(df, ["name"])) == [
        ("B",),
        ("b",),
        ("Ｑ",),
        ("🙂",),
    ]
