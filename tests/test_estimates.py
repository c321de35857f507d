from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from scoreloom.operators.bootstrap import bootstrap_means
from scoreloom.plans import estimates
from scoreloom.sources.tables import read_table
from tests.support import assert_same_rows, rows, run_sql, read_records, write_tables


def values_by_model(data_dir: str, column: str) -> dict[str, list[int]]:
    sql = f"""
        SELECT model, list({column} ORDER BY {column}) FROM evals
        WHERE model IS NOT NULL AND {column} IS NOT NULL GROUP BY model
    """
    return dict(rows(run_sql(data_dir, sql)))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    expected = values_by_model(data_dir, "tokens")
    actual = rows(estimates.approx_token_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        m: len(values) for m, values in expected.items()
    }
    for model, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, value in zip(estimates.TOKEN_QUANTILES.values(), quantiles):
            min_rank = bisect_left(expected[model], value) + 1
            max_rank = bisect_right(expected[model], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_integers_beyond_double_precision(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, evals=[{"row_id": 1, "model": "m", "tokens": 2**53 + 1}]
    )
    assert rows(estimates.approx_token_quantiles(spark, data_dir)) == [
        ("m", 1, *[2**53 + 1] * 4)
    ]


def test_prompt_coverage_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT DISTINCT model, category, count(*) OVER cell, count(DISTINCT prompt_id) OVER cell,
               count(DISTINCT prompt_id) OVER (PARTITION BY model)
        FROM evals WHERE model IS NOT NULL AND category IS NOT NULL AND prompt_id IS NOT NULL
        WINDOW cell AS (PARTITION BY model, category)
    """
    actual = sorted(rows(estimates.approx_prompt_coverage(spark, data_dir)))
    for estimate, exact in zip(
        actual, sorted(rows(run_sql(data_dir, sql))), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_merged_sketches_match_single_pass_coverage(spark, odd_dir):
    evals_df = read_table(spark, odd_dir, "evals")
    sketch_dfs = [
        estimates.prompt_sketches(evals_df.filter(cond))
        for cond in ("row_id < 0", "row_id >= 0")
    ]
    merged_df = estimates.coverage_from_sketches(sketch_dfs[0].union(sketch_dfs[1]))
    assert_same_rows(merged_df, rows(estimates.approx_prompt_coverage(spark, odd_dir)))


def assert_frequent_questions(spark, data_dir: str) -> None:
    counts = Counter(
        row["question"]
        for row in read_records(data_dir, "call_results")
        if row["question"] is not None
        and (row["question"], row["status"]) != ("【统计】", None)
    )
    num_calls = counts.total()
    actual = rows(estimates.frequent_questions(spark, data_dir))
    assert {row[0] for row in actual} >= {
        q for q, count in counts.items() if 200 * count >= num_calls
    }
    for question, estimate, total_calls in actual:
        assert counts[question] >= 0.004 * num_calls and total_calls == num_calls
        assert abs(estimate - counts[question]) <= 0.001 * num_calls


def test_frequent_questions(spark, data_dir):
    assert_frequent_questions(spark, data_dir)


def test_frequent_questions_when_cardinality_exceeds_sketch_size(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    common = ["on the bar"] * 500 + ["below"] * 399 + [""] * 30_000
    questions = common + [f"rare {i}" for i in range(100_000 - len(common))]
    results = [{"question": question} for question in questions]
    assert_frequent_questions(spark, write_tables(tmp_path, call_results=results))


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    expected = values_by_model(data_dir, "score")
    actual = rows(estimates.bootstrap_score_intervals(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(expected)
    for model, sample_size, mean, low, high in actual:
        scores = np.array(expected[model])
        assert (sample_size, mean) == (len(scores), pytest.approx(scores.mean()))
        assert scores.min() <= low <= high <= scores.max()
        if sample_size >= 100:
            std_error = scores.std() / np.sqrt(sample_size)
            normal_interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
            assert (low, high) == pytest.approx(normal_interval, abs=std_error)


def test_bootstrap_depends_on_seed_not_partitioning(spark, odd_dir):
    evals_df = read_table(spark, odd_dir, "evals")

    def compute_intervals(df, seed):
        return sorted(rows(bootstrap_means(df, "model", "tokens", seed=seed)))

    assert (
        compute_intervals(evals_df, 1)
        == compute_intervals(evals_df.repartition(13), 1)
        != compute_intervals(evals_df, 2)
    )
