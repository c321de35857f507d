"""Tests for peak call load. All call records are synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from scoreloom.operators.ordering import SEGMENT_ROWS_SETTING
from scoreloom.plans.calls import PEAK_CALL_LOAD_SQL, peak_call_load
from tests.support import assert_matches_sql, assert_same_rows, write_tables

# DST starts in the test session's time zone two hours after this midnight.
MIDNIGHT = datetime(2025, 3, 9)


def at(seconds: int | None) -> datetime | None:
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def make_call_records(calls: list[tuple]) -> list[dict]:
    return [
        dict(
            call_id=call_id,
            model=model,
            sent_at=at(start),
            ended_at=at(end),
            http_status=status,
        )
        for call_id, (model, start, end, status) in enumerate(calls)
    ]


def test_load_spans_midnight_and_respects_interval_boundaries(spark, tmp_path):
    calls = [
        ("a", -30, 10, 200),
        ("a", 0, None, 429),
        ("a", 10, 40, 200),
        ("a", 30, 30, 429),
        ("b", 5, 6, None),
        ("b", 5, 4, 200),
        ("b", 5, None, 200),
        (None, 0, 100, 429),
    ]
    assert_same_rows(
        peak_call_load(
            spark, write_tables(tmp_path, responses=make_call_records(calls) * 2)
        ),
        [
            ("a", date(2025, 3, 8), 1, 1, 1, at(-30), 0, None),
            ("a", date(2025, 3, 9), 3, 2, 3, at(10), 2, 2.5),
            ("b", date(2025, 3, 9), 3, 2, 3, at(5), 0, None),
        ],
    )


def test_skewed_model_split_into_segments_matches_sql(spark, tmp_path, configure):
    configure(SEGMENT_ROWS_SETTING, 20)
    rng = Random(0)
    calls = [
        (
            rng.choice("aaab"),
            start,
            start + rng.randrange(-5, 90),
            rng.choice([200, 429]),
        )
        for start in rng.choices(range(7000, 7400), k=600)
    ]
    data_dir = write_tables(tmp_path, responses=make_call_records(calls))
    assert_matches_sql(peak_call_load(spark, data_dir), data_dir, PEAK_CALL_LOAD_SQL)
