"""Test jobs against hand-computed results on synthetic rows with ties, nulls and boundary values."""

import json
from datetime import date, datetime, timedelta

import pytest

from scoreloom.plans import (
    batches,
    calls,
    enrichment,
    prompting,
    rankings,
    reliability,
    trends,
    validation,
)
from tests.support import assert_same_rows, rows, write_tables

MONDAY = datetime(2025, 3, 3)
SECONDS_PER_DAY = 24 * 3600
SUMMARY_MARKER = "【统计】"


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def make_records(columns: str, *values: tuple, **constants) -> list[dict]:
    """Build records with the given columns and sequential IDs from 0, returned in reverse order."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    defaults = {"run_id": 1, "batch_id": 1, "sent_at": MONDAY, **constants}
    return [
        {"row_id": n, "call_id": n, **defaults, **record}
        for n, record in enumerate(records)
    ][::-1]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_result_violations(run):
    results = make_records(
        "batch_id status http_status answer tokens",
        (1, "error", 500, None, 0),
        (2, "success", 200, " ", None),
        (1, "success", None, "", 0),
        (1, "Success", 201, None, 0),
        (2, "success", 201, None, -1),
        question="q",
    )
    assert_same_rows(
        run(validation.result_violations, call_results=results),
        [
            (2, "success_codes", 1, 1, "q", None),
            (2, "answers_present", 1, 1, "q", None),
            (2, "success_tokens", 1, 1, "q", None),
            (4, "success_codes", 2, 1, "q", 201),
            (4, "answers_present", 2, 1, "q", 201),
        ],
    )


def test_offender_lists(run):
    results = make_records(
        "status", (None,), *[("success",)] * 11, answer="a", tokens=1
    )
    ((*summary, records_json),) = rows(
        run(validation.offender_lists, call_results=results)
    )
    assert summary == [1, "success_codes", 11, "1,2,3,4,5,6,7,8,9,10"]
    assert json.loads(records_json) == [{"question": None, "http_status": None}] * 10


def test_call_latency(run):
    responses = make_records(
        "model stream http_status error_kind ended_at",
        ("m", False, 200, None, at(0)),
        ("m", None, 200, None, at(1)),
        ("m", False, 200, None, at(3.5)),
        ("m", True, 200, None, at(2)),
        ("m", True, 200, None, at(-1)),
        ("m", True, 200, None, None),
        ("m", True, 200, "connection", at(9)),
        ("m", True, 201, None, at(9)),
        (None, True, 200, None, at(9)),
    )
    assert_same_rows(
        run(calls.call_latency, responses=responses + responses[-1:]),
        [("m", False, 3, 1.5, 1.0, 3.25, 3.5), ("m", True, 1, 2.0, 2.0, 2.0, 2.0)],
    )


def test_call_error_breakdown(run):
    responses = make_records(
        "model run_id stream http_status error_kind",
        ("m", 1, None, 200, None),
        ("m", 1, False, 200, None),
        ("m", 2, False, 200, "timeout"),
        ("m", 2, False, None, None),
        ("M", 3, True, 429, None),
        (None, 4, True, 429, None),
    )
    assert_same_rows(
        run(calls.call_error_breakdown, responses=responses * 2),
        [
            ("m", False, "http_200", 2, 1, 0.5),
            ("m", False, "timeout", 1, 1, 0.25),
            ("m", False, "no_code", 1, 1, 0.25),
            ("M", True, "http_429", 1, 1, 1.0),
        ],
    )


def test_token_spend(run):
    def make_body(tokens) -> str:
        choices = [{"message": {"content": ""}}]
        return json.dumps({"choices": choices, "usage": {"total_tokens": tokens}})

    responses = make_records(
        "sent_at http_status body",
        (at(0), 200, make_body(7)),
        (at(SECONDS_PER_DAY - 0.001), 200, make_body(None)),
        (at(SECONDS_PER_DAY), 500, make_body(9)),
        (at(3 * SECONDS_PER_DAY), 200, make_body(0)),
        (at(3 * SECONDS_PER_DAY), 200, make_body(5)),
        (at(3 * SECONDS_PER_DAY), 200, "cut {"),
        model="m",
    )
    assert_same_rows(
        run(calls.token_spend, responses=responses * 2),
        [
            ("m", date(2025, 3, 3), 2, 2, 1, 7, 7),
            ("m", date(2025, 3, 4), 1, 0, 0, 0, 7),
            ("m", date(2025, 3, 6), 3, 2, 1, 5, 12),
        ],
    )


def test_failure_streaks(run):
    codes = [500, None, 429, 200, 500, 500, 200, 201, 500, 500]
    responses = make_records(
        "http_status sent_at", *[(code, at(n // 2)) for n, code in enumerate(codes)]
    )
    assert_same_rows(
        run(calls.failure_streaks, responses=responses * 2),
        [(1, 0, 2, at(0), at(1), 3, True), (1, 7, 9, at(3), at(4), 3, False)],
    )


def test_pacing_audit(run):
    responses = make_records(
        "run_id sent_at ended_at http_status",
        (1, at(0), at(1), 429),
        (1, at(1.5), at(2), 429),
        (1, at(2.499999), at(4), 429),
        (1, at(3), None, 200),
        (1, at(3), at(5), 200),
        (2, at(0), at(1), None),
    )
    assert_same_rows(
        run(calls.pacing_audit, responses=responses * 2),
        [(1, 5, 3, 2, -1_000_000, 3, 1), (2, 1, 0, 0, None, 0, 0)],
    )


def test_reconcile_summary_rows(run):
    results = make_records(
        "batch_id question status answer tokens",
        (1, SUMMARY_MARKER, None, "older", 1),
        (1, SUMMARY_MARKER, "success", "a", 4),
        (1, "q", None, "a", None),
        (1, SUMMARY_MARKER, None, "共2条, 成功1条, 总Token: 4", 4),
        (2, SUMMARY_MARKER, None, "共0条, 成功0条, 总Token: 0", 3),
        (3, "q", "Success", "a", 2),
        (4, SUMMARY_MARKER, None, "共0条, 成功0条, 总Token: 0", None),
    )
    assert_same_rows(
        run(batches.reconcile_summary_rows, call_results=results),
        [
            (1, 2, 2, 1, 4, 0, "ok"),
            (2, 1, 0, 0, 0, 3, "stale"),
            (3, 0, 1, 0, 2, None, "missing"),
            (4, 1, 0, 0, 0, None, "stale"),
        ],
    )


def test_answer_consistency(run):
    answers = [(1, "q", "z"), (1, "q", "Z"), (2, "q", "Z"), (2, "q", "z")]
    answers += [
        (3, "q", ""),
        (3, "q", None),
        (1, "Q", "z"),
        (1, None, "z"),
        (1, None, "z"),
    ]
    results = make_records("batch_id question answer", *answers, status="success")
    assert rows(run(batches.answer_consistency, call_results=results)) == [
        ("q", 4, 2, 2, "z", 0.5)
    ]


METADATA = make_records(
    "model provider max_tokens",
    *[("a", "p", 5), ("a", "p", 10), ("a", "", None), (None, "p", 0)],
    *[("twice", "r", 1), ("twice", "r", 1), ("bare", None, 1), ("idle", "s", 1)],
)


def test_provider_scorecard(run):
    evals = make_records(
        "model score passed tokens",
        *[
            ("a", 80, True, 10),
            ("a", None, None, 11),
            (None, 50, False, None),
            ("A", 0, True, 99),
        ],
    )
    assert_same_rows(
        run(enrichment.provider_scorecard, evals=evals, model_meta=METADATA),
        [("p", 1, 3, 65.0, 1, 21, 1), ("", 1, 2, 80.0, 1, 21, 0)],
    )


def test_meta_coverage(run):
    evals = make_records(
        "model", ("a",), ("a",), (None,), ("twice",), ("bare",), ("a ",)
    )
    assert_same_rows(
        run(enrichment.meta_coverage, evals=evals, model_meta=METADATA),
        [
            ("a", 2, 3, 6, "conflicting"),
            (None, 1, 1, 1, "ok"),
            ("twice", 1, 2, 2, "repeated"),
            ("bare", 1, 1, 1, "no_provider"),
            ("a ", 1, 0, 1, "unlisted"),
            ("idle", 0, 1, 0, "unused"),
        ],
    )


def test_top_models_per_category(run):
    scores = [
        ("a", 100),
        ("a", 80),
        ("a", None),
        ("b", 90),
        ("c", 70),
        ("d", 70),
        ("e", 69),
    ]
    evals = make_records("model score", *scores, (None, 100), category="")
    assert_same_rows(
        run(rankings.top_models_per_category, evals=evals).drop("category"),
        [("a", 1, 2, 90.0), ("b", 1, 1, 90.0), ("c", 3, 1, 70.0), ("d", 3, 1, 70.0)],
    )


def test_score_token_frontier(run):
    answers = [
        ("a", 90, 10),
        ("twin", 90, 10),
        ("wordy", 90, 11),
        ("terse", 1, 1),
        ("a", 0, None),
    ]
    evals = make_records("model score tokens", *answers, category="c")
    assert_same_rows(
        run(rankings.score_token_frontier, evals=evals),
        [
            ("c", "a", 1, 90.0, 10.0, 0, True),
            ("c", "twin", 1, 90.0, 10.0, 0, True),
            ("c", "wordy", 1, 90.0, 11.0, 2, False),
            ("c", "terse", 1, 1.0, 1.0, 0, True),
        ],
    )


def test_weekly_score_trend(run):
    scores = [
        (at(0), 10),
        (at(7 * SECONDS_PER_DAY - 1), 30),
        (at(7 * SECONDS_PER_DAY), 50),
        (at(21 * SECONDS_PER_DAY), 70),
        (None, 99),
    ]
    assert_same_rows(
        run(
            trends.weekly_score_trend,
            evals=make_records("scored_at score", *scores, model="m"),
        ),
        [
            ("m", date(2025, 3, 3), 2, 20.0, None, 20.0),
            ("m", date(2025, 3, 10), 1, 50.0, 30.0, 30.0),
            ("m", date(2025, 3, 24), 1, 70.0, None, 40.0),
        ],
    )


def test_hardest_prompts(run):
    tied_scores = [(prompt, "m", 50) for prompt in range(20)] * 5
    scores = [*tied_scores, *[(30, None, 10)] * 5, *[(31, "m", 0)] * 4, (31, "m", None)]
    evals = make_records("prompt_id model score", *scores, category="c")
    assert_same_rows(
        run(
            trends.hardest_prompts,
            evals=evals,
            prompts=[{"prompt_id": 30, "question": " q"}],
        ),
        [
            ("c", 30, 1, 5, 0, 10.0, " q"),
            *[("c", n, n + 2, 5, 1, 50.0, None) for n in range(19)],
        ],
    )


def test_verdict_flips(run):
    verdicts = [(1, at(5), True), (1, at(5), False), (1, None, False), (1, at(9), None)]
    evals = make_records(
        "prompt_id scored_at passed", *verdicts, *[(2, at(0), True)] * 2, model="m"
    )
    assert rows(run(trends.verdict_flips, evals=evals)) == [("m", 1, 3, 1, 2, False)]


def test_prompt_table(run):
    short, long = "🙂" * 200, " " * 201
    turns = [(1, None, "user", "a"), (1, 2, "user", short), (1, 2, "user", "￮")]
    turns += [
        (0, 9, "user", long),
        (0, 9, "user", long),
        (0, 1, "User", "b"),
        (0, 2, "user", ""),
    ]
    assert_same_rows(
        run(
            prompting.prompt_table,
            conversations=make_records("conv_id turn role text", *turns),
        ),
        [
            *[(1, 0, 9, long, True), (2, 0, 9, long, True)],
            *[(3, 1, 2, "￮", False), (4, 1, 2, short, False), (5, 1, None, "a", False)],
        ],
    )


def test_prompt_preview(run):
    prompts = [
        (9, 1, "🙂" * 29 + "\nx", True),
        (4, 1, None, None),
        (5, 2, "100%", False),
    ]
    assert_same_rows(
        run(
            prompting.prompt_preview,
            prompts=make_records("prompt_id suite_id question stream", *prompts),
        ),
        [
            (9, 1, f"[2/2] 流式：{'🙂' * 29}\n..."),
            (4, 1, "[1/2] 普通：..."),
            (5, 2, "[1/1] 普通：100%..."),
        ],
    )


def test_baseline_comparison(run):
    scores = [("brenvo-chat", prompt, 50) for prompt in range(30)]
    scores += [("few", 0, 50), ("few", 0, 54), ("few", 1, 56), ("few", 99, 0)]
    scores += [
        (model, prompt, 51)
        for model, n in (("30", 30), ("29", 29))
        for prompt in range(n)
    ]
    assert_same_rows(
        run(
            reliability.baseline_comparison,
            evals=make_records("model prompt_id score", *scores),
        ),
        [
            ("few", 2, 4.0, 2.0, False),
            ("30", 30, 1.0, 0.0, True),
            ("29", 29, 1.0, 0.0, False),
        ],
    )


def test_verdict_agreement(run):
    verdicts = [("c", 80, True), ("c", 79, False), ("c", 79, True), ("c", 0, False)]
    verdicts += [("c", None, True), ("same", 90, True), (None, 90, True)]
    actual_df = run(
        reliability.verdict_agreement,
        evals=make_records("category score passed", *verdicts),
    )
    assert_same_rows(actual_df, [("c", 4, 0.75, 0.5), ("same", 1, 1.0, None)])


def test_prompt_discrimination(run):
    scores = [
        (f"m{n}", *pair)
        for n in range(5)
        for pair in enumerate([20 * n, 10 * n, 4 - n, 7], 1)
    ]
    scores += [(f"rare{n}", prompt, n) for n in range(4) for prompt in (5, 6)]
    assert_same_rows(
        run(
            reliability.prompt_discrimination,
            evals=make_records("model prompt_id score", *scores),
        ),
        [(1, 5, 1.0), (2, 5, 1.0), (3, 5, -1.0), (4, 5, None)],
    )
