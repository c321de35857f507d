"""Small edge-case tables with nulls, ties, duplicates, skewed keys and malformed records.

All rows are synthetic test data, including the chat turns and the corrupted responses and
files.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from tests.workbook_files import build_workbook

MODELS = [
    "brenvo-chat",
    "deepolm-chat",
    "BRENVO",
    " brenvo-7b ",
    "砾舟-3",
    "Ｑ",
    "🙂",
    "",
    None,
]
CATEGORIES = ["安全", "安全 ", "时事", "NA", "=1+1", 'a,"b"\r\nc', "../..", "", None]
TEXTS = [
    "何为 {x} %s $1 \\n？",
    "NA",
    " ",
    "",
    None,
    'a,"b"\r\n\x01_x0041_',
    "𠮷" * 230,
    "【统计】",
]
EDGE_CASE_JSON_VALUES = [
    None,
    0,
    7,
    -3,
    1.0,
    2**63,
    True,
    "",
    "5",
    "text",
    [],
    [None],
    {},
    {"0": {}},
]

# Ten minutes before the North American DST transition, when 02:00 jumps to 03:00.
START = datetime(2025, 3, 9, 1, 50)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    random = Random(seed)
    return {
        "evals": _generate_evals(random),
        "eval_files": [
            {"file_id": i, "file_name": "scores.csv", "content": content}
            for i, content in enumerate(
                [None, "", "\n\r\n", *map(csv_file, [random] * 40)]
            )
        ],
        "model_meta": [
            {
                "model": random.choice([*MODELS[1:], "unused"]),
                "provider": random.choice(["甲", "b", "", None]),
                "max_tokens": random.choice([0, 100, None]),
            }
            for _ in range(12)
        ]
        + [{"model": MODELS[0], "provider": "甲", "max_tokens": 50}] * 2,
        "conversations": [
            {
                "conv_id": _skewed_choice(random, range(4)),
                "turn": random.choice([0, 1, None]),
                "role": _skewed_choice(random, ["user", "User", "assistant", None]),
                "text": _skewed_choice(random, TEXTS),
            }
            for _ in range(600)
        ],
        "prompts": [
            {
                "prompt_id": prompt_id,
                "suite_id": _skewed_choice(random, range(6)),
                "question": random.choice(TEXTS),
                "stream": random.choice([True, False, None]),
                "tier": random.choice(["easy", "medium", "hard", "Hard", None]),
            }
            for prompt_id in random.sample(range(-20, 200), 200)
        ],
        "runs": [
            {
                "run_id": i,
                "suite_id": i % 7,
                "model": random.choice(MODELS),
                "started_at": START,
            }
            for i in range(1, 10)
        ],
        "responses": _generate_responses(random),
        "stream_lines": _generate_stream_lines(random),
        "call_results": _generate_call_results(random),
        "result_workbooks": _generate_workbooks(random),
    }


def _skewed_choice(random: Random, values):
    """Pick a random value, choosing the first one over a third of the time to simulate skew."""
    return values[0] if random.random() < 0.35 else random.choice(values)


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + random.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return random.sample(all_rows, len(all_rows))


def _generate_evals(random: Random) -> list[dict]:
    timestamps = [
        START + timedelta(days=d, minutes=m)
        for d in (0, 1, 8, 30)
        for m in (-110, 30, 250)
    ]
    return [
        {
            "row_id": row_id,
            "model": _skewed_choice(random, MODELS),
            "category": _skewed_choice(random, CATEGORIES),
            "score": random.choice([-1, 79, 80, 100, 120, 120, None]),
            "passed": random.choice([True, False, None]),
            "tokens": random.choice([-1, 0, 70, 2**40, None, random.randrange(500)]),
            "prompt_id": _skewed_choice(random, [*range(30), 999, None]),
            "scored_at": _skewed_choice(random, [None, *timestamps]),
        }
        for row_id in random.sample(range(-(2**61), 2**61), 3000)
    ]


def csv_file(random: Random) -> str:
    """Generate a scores CSV with a random layout and a few malformed records."""
    numbers = ["85", "85", "7", "85.0", "-0", "007", "NA", "", str(2**40)]
    bad_values = [
        "87.5",
        " 1",
        "+1",
        "1e3",
        "八十",
        "８５",
        "85.00",
        str(2**63),
        "yes",
        "1\n",
    ]
    column_values = {
        "model": [model or "" for model in MODELS],
        "category": [category or "null" for category in CATEGORIES],
        "score": numbers,
        "passed": ["True", "FALSE", "tRue", "None"],
        "tokens": numbers,
        "Score": ["1.5", "2"],
        "": ['"', ",", "a\rb"],
    }
    header = random.sample([*column_values, "score"], random.randrange(1, 9))
    buffer = io.StringIO()
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=random.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(random.randrange(12)):
        record = [
            random.choice(bad_values if random.random() < 0.05 else column_values[name])
            for name in header
        ]
        writer.writerow(
            random.choice([record] * 8 + [record[1:], [*record, ""], header, []])
        )
    content = random.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()
    return content.rstrip("\r\n") if random.random() < 0.3 else content


def _corrupt_json(random: Random, value, rate: float):
    """Recursively corrupt a JSON value by dropping fields or substituting edge-case values."""
    if random.random() < rate:
        return random.choice(EDGE_CASE_JSON_VALUES)
    if isinstance(value, dict):
        return {
            k: _corrupt_json(random, v, rate)
            for k, v in value.items()
            if random.random() > rate
        }
    return (
        [_corrupt_json(random, item, rate) for item in value]
        if isinstance(value, list)
        else value
    )


def _generate_document(
    random: Random, message_key: str, rate: float, **json_options
) -> str:
    texts = ["答", "", ' "x"\n', "data: [DONE]", "🙂\x00\x85", "\N{LINE SEPARATOR}"]
    choices = [
        {message_key: {"content": random.choice(texts)}}
        for _ in range(random.choice([1, 1, 2]))
    ]
    payload = {"choices": choices, "usage": {"total_tokens": random.randrange(4)}}
    text = json.dumps(
        _corrupt_json(random, payload, rate),
        ensure_ascii=random.random() < 0.5,
        **json_options,
    )
    malformed = [
        text[:-1],
        f"{text} x",
        f"{text}]",
        f"{text},{text}",
        text * 2,
        "",
        "{'a': 1}",
    ]
    return (
        random.choice(malformed)
        if random.random() < 0.1
        else random.choice([text, f" {text}\t"])
    )


def plain_body(random: Random) -> str:
    """Generate a non-streaming response body that is often malformed."""
    return _generate_document(random, "message", 0.06, indent=random.choice([None, 1]))


def generate_sse_lines(random: Random, num_chunks: int) -> list[str]:
    """Generate the server-sent event lines of a streaming response that is often malformed."""
    noise = ["", ": ping", "data:{}", " data: {}", "DATA: 1", "data: [done]", "data: "]
    lines = []
    for _ in range(num_chunks):
        lines += [
            f"data: {_generate_document(random, 'delta', 0.1 / num_chunks)}",
            random.choice(noise),
        ]
    done_marker = random.choice(["data: [DONE]", "data:  [DONE]\t", ""])
    lines.insert(
        random.choice([len(lines), random.randint(0, len(lines))]), done_marker
    )
    return lines


def streamed_body(random: Random) -> str:
    """Generate a streaming response body with LF, CRLF or CR line endings."""
    return random.choice(["\n", "\r\n", "\r"]).join(
        generate_sse_lines(random, random.randrange(5))
    )


def _generate_responses(random: Random) -> list[dict]:
    calls = []
    for call_id in random.sample(range(5000), 700):
        stream = random.choice([True, True, False, None])
        make_body, make_mismatched_body = (
            (streamed_body, plain_body) if stream else (plain_body, streamed_body)
        )
        sent_at = START + timedelta(
            days=random.choice([0, 0, 1]),
            minutes=5 * random.randrange(30),
            microseconds=random.choice([0, 0, 1, 499_999, 500_000]),
        )
        latency = timedelta(
            microseconds=random.choice([-1, 0, random.randrange(10**8)])
        )
        calls.append(
            {
                "call_id": call_id,
                "run_id": _skewed_choice(random, [1, *range(8)]),
                "prompt_id": _skewed_choice(random, range(25)),
                "model": _skewed_choice(random, MODELS),
                "question": random.choice(TEXTS),
                "stream": stream,
                "http_status": random.choice([200] * 8 + [201, 429, None]),
                "body": random.choice(
                    [make_body(random)] * 15 + [make_mismatched_body(random), None]
                ),
                "error_kind": random.choice(
                    [None] * 25 + ["timeout", "connection", "outer", "?"]
                ),
                "error_detail": random.choice(TEXTS),
                "sent_at": sent_at,
                "ended_at": random.choice([sent_at + latency] * 5 + [None]),
            }
        )
    return _with_duplicates(random, calls)


def _generate_stream_lines(random: Random) -> list[dict]:
    gaps = [timedelta(seconds=s) for s in (0, 0, 1, 30, 60, 60.000001, 200, -45)]
    lines = []
    for stream_id in range(60):
        received_at = START
        num_chunks = random.randrange(5) if stream_id else 80
        for line_no, line in enumerate(generate_sse_lines(random, num_chunks)):
            received_at += random.choice(gaps)
            if random.random() < 0.95:
                lines.append(
                    {
                        "stream_id": stream_id,
                        "line_no": line_no,
                        "line": line,
                        "received_at": received_at,
                    }
                )
    return _with_duplicates(random, lines)


def _generate_result(random: Random) -> dict:
    return {
        "question": _skewed_choice(random, TEXTS),
        "answer": random.choice(TEXTS),
        "tokens": random.choice([0, -1, 9, 9, None]),
        "stream": random.choice([True, False, None]),
        "status": random.choice(["success"] * 5 + ["error", "Success", "", None]),
        "http_status": random.choice([200, 200, 202, None]),
    }


def _generate_call_results(random: Random) -> list[dict]:
    results = [
        {"batch_id": _skewed_choice(random, range(20)), **_generate_result(random)}
        for _ in range(600)
    ]
    accurate_summary = {
        "question": "【统计】",
        "answer": "共0条, 成功0条, 总Token: 0",
        "tokens": 0,
    }
    results.append({"batch_id": 77, **accurate_summary})
    row_ids = random.sample(range(-500, 5000), len(results))
    return [{"row_id": row_id, **result} for row_id, result in zip(row_ids, results)]


def _generate_workbooks(random: Random) -> list[dict]:
    contents = [
        None,
        b"",
        b"question,answer",
        build_workbook([]),
        build_workbook([["a"]])[:-40],
    ]
    for _ in range(25):
        column_names = list(_generate_result(random))
        column_names += random.sample(
            ["tokens", "Status", "", None], random.randrange(3)
        )
        header = random.sample(column_names, len(column_names) - random.randrange(2))
        sheet = [header]
        for _ in range(random.randrange(15)):
            result = _generate_result(random)
            edge_case_cells = [None, "", "42", 200.0, 1.5, 2**40, True]
            sheet.append(
                [
                    random.choice([result.get(name)] * 30 + edge_case_cells)
                    for name in header
                ]
            )
        sheet.insert(random.randint(1, len(sheet)), ["", None])
        contents.append(
            build_workbook(sheet, random.choice(["shared", "inline", "runs"]))
        )
    return [
        {"workbook_id": i, "file_name": "results.xlsx", "content": content}
        for i, content in enumerate(contents)
    ]
