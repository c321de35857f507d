"""Tests for response decoding. All response bodies, valid or malformed, are synthetic."""

import json
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.operators import decoding
from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.sources.literals import from_records
from tests.brute_force import decode_body
from tests.odd_tables import plain_body, streamed_body
from tests.support import assert_same_rows, rows

MESSAGE = '"choices":[{"message":{"content":"ab"}}]'
CONTENT_EVENT = 'data: {"choices":[{"delta":{"content":"a"}}],"usage":null}\n\n'
USAGE_EVENT = 'data: {"choices":[],"usage":{"total_tokens":9}}\n\n'
INVALID_BODY_OUTCOME = ("未知错误: invalid body", 0, "error", None)


def success(answer, tokens):
    return answer, tokens, "success", 200


def responses(spark, calls):
    records = [
        {"call_id": i, "http_status": 200, **call} for i, call in enumerate(calls)
    ]
    return from_records(spark, records, TABLE_SCHEMAS["responses"])


def assert_outcomes(spark, cases):
    results_df = decoding.normalize_responses(
        responses(spark, [call for call, _ in cases])
    )
    actual = rows(results_df.select("answer", "tokens", "status", "http_status"))
    assert actual == [outcome for _, outcome in cases]


def test_normalizes_failed_calls(spark):
    assert_outcomes(
        spark,
        [
            ({"http_status": 201}, ("API返回非200状态码: 201", 0, "error", 201)),
            ({"http_status": None, "body": f"{{{MESSAGE}}}"}, INVALID_BODY_OUTCOME),
            (
                {"error_kind": "timeout", "stream": True},
                ("请求超时（30秒）", 0, "error", None),
            ),
            (
                {"error_kind": "connection", "body": CONTENT_EVENT},
                ("网络连接错误", 0, "error", None),
            ),
            (
                {"error_kind": "outer", "error_detail": "{x}"},
                ("外部异常: {x}", 0, "error", None),
            ),
            (
                {"error_kind": "unknown", "http_status": 500},
                ("未知错误: ", 0, "error", None),
            ),
        ],
    )


def test_decodes_non_streaming_bodies(spark):
    expected_by_body = {
        f'{{{MESSAGE},"usage":{{"total_tokens":9}}}}': success("ab", 9),
        f"{{{MESSAGE}}}": success("ab", 0),
        f'{{{MESSAGE},"usage":{{}}}}': success("ab", 0),
        f'{{{MESSAGE},"usage":{{"total_tokens":null}}}}': success("ab", None),
        '{"choices":[{"message":{"content":null}}]}': success(None, 0),
        f'{{{MESSAGE},"usage":null}}': INVALID_BODY_OUTCOME,
        f'{{{MESSAGE},"usage":{{"total_tokens":"9"}}}}': INVALID_BODY_OUTCOME,
        f"{{{MESSAGE}}} trailing": INVALID_BODY_OUTCOME,
        f'{{{MESSAGE}}},"5be1c0a7e9"] trailing': INVALID_BODY_OUTCOME,
        '{"choices":[{"message":{}}]}': INVALID_BODY_OUTCOME,
        '{"choices":[]}': INVALID_BODY_OUTCOME,
        "<html>": INVALID_BODY_OUTCOME,
        "[" * 100_000: INVALID_BODY_OUTCOME,
        None: INVALID_BODY_OUTCOME,
    }
    assert_outcomes(
        spark, [({"body": body}, outcome) for body, outcome in expected_by_body.items()]
    )


def test_decodes_streaming_bodies(spark):
    expected_by_body = {
        f"{CONTENT_EVENT}{CONTENT_EVENT}{USAGE_EVENT}data: [DONE]": success("aa", 9),
        f"{CONTENT_EVENT}{USAGE_EVENT}".replace("\n", "\r"): success("a", 9),
        f"{USAGE_EVENT}data:  [DONE]\t\n{CONTENT_EVENT}": success("", 9),
        f": ping\n{CONTENT_EVENT.replace(': ', ':')} {CONTENT_EVENT}{USAGE_EVENT}": success(
            "", 9
        ),
        f'{CONTENT_EVENT}{USAGE_EVENT}data: {{"cut': success("a", 9),
        f"{CONTENT_EVENT}{USAGE_EVENT}data: {{}}": success("a", 0),
        CONTENT_EVENT * 20_000 + USAGE_EVENT: success("a" * 20_000, 9),
        f"{USAGE_EVENT}{CONTENT_EVENT}": INVALID_BODY_OUTCOME,
        f"data: null\n{USAGE_EVENT}": INVALID_BODY_OUTCOME,
        f'data: {{"choices":[{{"delta":null}}]}}\n{USAGE_EVENT}': INVALID_BODY_OUTCOME,
        "": success("", 0),
        None: success("", 0),
    }
    cases = [
        ({"body": body, "stream": True}, outcome)
        for body, outcome in expected_by_body.items()
    ]
    assert_outcomes(spark, cases)


@pytest.mark.parametrize(
    ("streamed", "make_body", "decode"),
    [
        (False, plain_body, decoding.parse_completions),
        (True, streamed_body, decoding.sse_answers),
    ],
)
def test_decoding_fuzzed_bodies_matches_python_reference(
    spark, streamed, make_body, decode
):
    rng = Random(1)
    bodies = [make_body(rng) for _ in range(5000)]
    decoded_df = decode(
        responses(spark, [{"body": body, "stream": streamed} for body in bodies])
    )
    expected = [(i, *decode_body(body, streamed)) for i, body in enumerate(bodies)]
    assert 500 < sum(decodable for _, decodable, _, _ in expected) < 4500
    assert_same_rows(
        decoded_df.select("call_id", "decodable", "answer", "tokens"), expected
    )


@given(
    replies=st.lists(
        st.lists(st.text(max_size=8), max_size=6), min_size=30, max_size=60
    ),
    ensure_ascii=st.booleans(),
)
def test_sse_answers_reassembles_arbitrarily_chunked_text(spark, replies, ensure_ascii):
    def format_event(delta: str) -> str:
        chunk = {"choices": [{"delta": {"content": delta}}]}
        return f"data: {json.dumps(chunk, ensure_ascii=ensure_ascii)}\n\n"

    calls = [
        {"stream": True, "body": "".join(map(format_event, deltas))}
        for deltas in replies
    ]
    answers_df = decoding.sse_answers(responses(spark, calls)).select("answer")
    assert rows(answers_df) == [("".join(deltas),) for deltas in replies]


def test_explode_sse_payloads_can_read_past_done_marker(spark):
    responses_df = responses(
        spark, [{"stream": True, "body": "data: a \ndata: [DONE]\ndata: "}]
    )
    assert rows(decoding.explode_sse_payloads(responses_df).select("payload")) == [
        ("a ",)
    ]
    all_payloads_df = decoding.explode_sse_payloads(
        responses_df, until_done=False
    ).select("payload")
    assert rows(all_payloads_df) == [("a ",), ("[DONE]",), ("",)]


def test_chunk_with_duplicate_json_key_is_decoded_in_new_session(spark):
    body = CONTENT_EVENT.replace("{", '{"id":1,"id":2,', 1) + CONTENT_EVENT
    for decode in (decoding.sse_answers, decoding.normalize_responses):
        responses_df = responses(
            spark.newSession(), [{"body": body + USAGE_EVENT, "stream": True}]
        )
        assert rows(decode(responses_df).select("answer", "tokens")) == [("aa", 9)]
