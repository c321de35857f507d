"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from scoreloom.operators import checks, decoding
from scoreloom.plans import (
    calls,
    enrichment,
    ingest,
    rankings,
    replies,
    selection,
    statistics,
)
from scoreloom.sources import tables
from scoreloom.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def large_tables(configure, monkeypatch):
    """Inflate size estimates so jobs are planned as if each table could saturate the cluster."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(tables, "estimated_bytes", lambda _: 10**14)


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_predicates_are_pushed_down(spark, sample_dir):
    plan = physical_plan(selection.filter_high_passed(spark, sample_dir))
    assert "GreaterThanOrEqual(score,80)" in plan and "EqualTo(passed,true)" in plan
    plan = physical_plan(selection.filter_by_expression(spark, sample_dir))
    assert "EqualTo(model,brenvo-chat)" in plan and plan.count("FileScan") == 1


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = physical_plan(statistics.model_stats(spark, sample_dir))
    assert columns_read(plan) == {"model", "score", "tokens"} and "partial_avg" in plan
    plan = physical_plan(calls.call_error_breakdown(spark, sample_dir))
    assert not columns_read(plan) & {"body", "question"}


@pytest.mark.parametrize(
    "job",
    [
        statistics.score_rollup,
        statistics.count_conditions,
        rankings.model_leaderboard,
        ingest.csv_ingest_audit,
        ingest.infer_csv_types,
    ],
)
def test_multiple_aggregates_share_one_scan(spark, sample_dir, job):
    assert physical_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_all_checks_share_one_scan_and_one_shuffle(spark, sample_dir):
    results_df = read_table(spark, sample_dir, "call_results")
    plan = physical_plan(
        checks.run_checks(results_df, checks.standard_checks(), ["batch_id"])
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_filter_on_decoded_columns_does_not_reparse_json(spark, sample_dir):
    results_df = decoding.normalize_responses(
        read_table(spark, sample_dir, "responses")
    )
    plan = physical_plan(results_df.filter("status = 'success' AND tokens > 0"))
    assert plan.count("parseJson") == 2 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [calls.token_spend, replies.sse_answers, replies.lost_usage_audit]
)
def test_response_bodies_are_not_shuffled(spark, sample_dir, job):
    exchanges = re.findall("Exchange .*", physical_plan(job(spark, sample_dir)))
    assert exchanges and all(
        "ENSURE_REQUIREMENTS" in e and "body" not in e for e in exchanges
    )


@pytest.mark.parametrize(
    "job", [calls.token_spend, replies.sse_chunks, ingest.csv_ingest_audit]
)
def test_text_parsing_uses_no_python_udfs(spark, sample_dir, job):
    assert not re.search("Python|Arrow", physical_plan(job(spark, sample_dir)))


def test_metadata_is_broadcast_only_below_threshold(spark, sample_dir, configure):
    assert "BroadcastHashJoin" in physical_plan(
        enrichment.enrich_left(spark, sample_dir)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "SortMergeJoin" in physical_plan(enrichment.enrich_left(spark, sample_dir))
