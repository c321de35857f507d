import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from scoreloom.sources.tables import read_table
from scoreloom.streaming import calls, lines, scores
from scoreloom.streaming.job import StreamJob
from tests.support import assert_matches_sql, make_df, rows, read_records, write_rows

NOON = datetime(2025, 3, 3, 12)

JOBS = {
    scores.EvalReportStream: scores.STREAM_EVAL_REPORT_SQL,
    scores.ModelStatsStream: scores.STREAM_MODEL_STATS_SQL,
    scores.TokenUsageStream: scores.STREAM_TOKEN_USAGE_SQL,
    calls.ResultStream: calls.STREAM_NORMALIZE_RESPONSES_SQL,
    calls.SuccessRateStream: calls.STREAM_SUCCESS_RATE_SQL,
    calls.ErrorBurstStream: calls.STREAM_ERROR_BURSTS_SQL,
    lines.AnswerStream: lines.STREAM_ASSEMBLE_ANSWERS_SQL,
    lines.StallStream: lines.STREAM_STALLED_REPLIES_SQL,
}


def run_with_batches(job: StreamJob, *batches: list[dict]) -> list[tuple]:
    """Write one input file per batch, run the job until idle and return its sorted output rows."""
    input_dir = Path(job.location) / "arrivals"
    input_dir.mkdir(exist_ok=True)
    for records in batches:
        write_rows(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            job.source_table,
            records,
        )
    job.start(job.watch(str(input_dir), files_per_batch=1)).awaitTermination()
    return sorted(rows(job.read()), key=repr)


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.__name__)
def test_replaying_uncommitted_batch_is_idempotent(spark, odd_dir, tmp_path, kind):
    options = {
        scores.EvalReportStream: {"metadata": read_table(spark, odd_dir, "model_meta")},
        lines.AnswerStream: {"block_lines": 3},
    }.get(kind, {})
    records = read_records(odd_dir, kind.source_table)
    run_with_batches(
        kind(spark, location=str(tmp_path), **options), records[0::3], records[1::3]
    )
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / commit_file).unlink()

    restarted = kind(spark, location=str(tmp_path), **options)
    redelivered = (
        records[0::6] if kind.source_table in ("responses", "stream_lines") else []
    )
    run_with_batches(restarted, records[2::3] + redelivered)
    assert_matches_sql(restarted.read(), odd_dir, JOBS[kind])


@pytest.mark.parametrize("kind", [calls.ResultStream, calls.SuccessRateStream])
def test_call_arriving_weeks_late_appears_exactly_once(spark, tmp_path, kind):
    def make_call(day: int) -> dict:
        return {"call_id": day, "model": "m", "sent_at": NOON + timedelta(days=day)}

    job = kind(spark, str(tmp_path))
    initial = run_with_batches(
        job, [make_call(50), make_call(60)], [make_call(60)], [make_call(0)]
    )
    assert (
        len(initial) == 3
        and run_with_batches(job, [make_call(0), make_call(50)]) == initial
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll


def test_report_stream_quarantines_each_malformed_record_once(spark, tmp_path):
    metadata = make_df(
        spark, "model string, provider string", [(None, "a"), (None, "b")]
    )
    job = scores.EvalReportStream(spark, metadata, str(tmp_path))
    assert (
        len(
            run_with_batches(job, [{"file_id": 1, "content": "model,score\n,1\nm,x\n"}])
        )
        == 2
    )
    assert rows(job.quarantine()) == [(1, 2, "bad_value", "m,x")]


def test_late_failure_merges_two_bursts(spark, tmp_path):
    def make_failure(minute: int) -> dict:
        sent_at = NOON + timedelta(minutes=minute)
        return {
            "call_id": minute,
            "run_id": minute % 2,
            "model": "m",
            "sent_at": sent_at,
        }

    job = calls.ErrorBurstStream(spark, str(tmp_path))
    assert len(run_with_batches(job, [make_failure(0), make_failure(10)])) == 2
    assert run_with_batches(job, [make_failure(5)]) == [
        ("m", NOON, NOON + timedelta(minutes=10), 3, 0, 2)
    ]


def line(line_no: int, text: str = "", second: int = 0) -> dict:
    received_at = NOON + timedelta(seconds=second)
    return {
        "stream_id": 1,
        "line_no": line_no,
        "line": text,
        "received_at": received_at,
    }


def test_late_lines_shorten_then_remove_stall(spark, tmp_path):
    job = lines.StallStream(spark, str(tmp_path))
    assert run_with_batches(job, [line(0), line(3, second=180)]) == [
        (1, 3, NOON, 180_000_000)
    ]
    assert run_with_batches(job, [line(2, second=120)]) == [(1, 2, NOON, 120_000_000)]
    assert run_with_batches(job, [line(1, second=60)]) == []


def test_late_lines_update_assembled_answer(spark, tmp_path):
    def make_chunk(line_no: int, text: str) -> dict:
        return line(
            line_no, "data: " + json.dumps({"choices": [{"delta": {"content": text}}]})
        )

    job = lines.AnswerStream(spark, str(tmp_path), block_lines=2)
    assert run_with_batches(job, [make_chunk(0, "a"), make_chunk(5, "c")]) == [
        (1, False, 2, True, "ac", 0)
    ]
    assert run_with_batches(job, [make_chunk(1, "b"), make_chunk(0, "a")]) == [
        (1, False, 3, True, "abc", 0)
    ]
    assert run_with_batches(job, [line(3, "data: [DONE]")]) == [
        (1, True, 2, True, "ab", 0)
    ]
    assert run_with_batches(job, [make_chunk(2, "!")]) == [(1, True, 3, True, "ab!", 0)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_chunk_with_duplicate_json_key_is_kept_in_new_session(spark, tmp_path):
    chunk_template = (
        'data: {{"id":1,"id":2,"choices":[{{"delta":{{"content":"{}"}}}}]}}'
    )
    job = lines.AnswerStream(spark.newSession(), str(tmp_path))
    records = [line(0, chunk_template.format("A")), line(1, chunk_template.format("B"))]
    assert run_with_batches(job, records) == [(1, False, 2, True, "AB", 0)]


def test_backfill_reads_multi_file_table_in_place_exactly_once(
    spark, odd_dir, tmp_path
):
    read_table(spark, odd_dir, "evals").repartition(6).write.parquet(
        f"{tmp_path}/evals.parquet"
    )
    job = scores.ModelStatsStream(spark, f"{tmp_path}/job")
    for _ in range(2):
        assert_matches_sql(
            job.backfill(str(tmp_path)), odd_dir, scores.STREAM_MODEL_STATS_SQL
        )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3
    assert not (tmp_path / "job" / "inbox").exists()


def test_repeated_backfill_ingests_only_new_files(spark, odd_dir, tmp_path):
    (tmp_path / "evals.parquet").mkdir()
    job = scores.ModelStatsStream(spark, f"{tmp_path}/job")
    records = read_records(odd_dir, "evals")
    for part in range(3):
        write_rows(
            tmp_path / "evals.parquet" / f"{part}.parquet", "evals", records[part::3]
        )
        totals_df = job.backfill(str(tmp_path))
    assert_matches_sql(totals_df, odd_dir, scores.STREAM_MODEL_STATS_SQL)
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) > 3


def test_backfill_reads_partitioned_table_in_place(spark, odd_dir, tmp_path):
    evals_df = read_table(spark, odd_dir, "evals").selectExpr(
        "*", "pmod(row_id, 2) AS day"
    )
    evals_df.repartition(2).write.partitionBy("day").parquet(
        f"{tmp_path}/evals.parquet"
    )
    totals_df = scores.stream_model_stats(spark, str(tmp_path), f"{tmp_path}/job")
    assert_matches_sql(totals_df, odd_dir, scores.STREAM_MODEL_STATS_SQL)
    assert not (tmp_path / "job" / "inbox").exists()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = lines.StallStream(spark, str(tmp_path))
    run_with_batches(job, [line(0)])
    write_rows(tmp_path / "old.parquet", "stream_lines", [line(1, second=61)])
    os.utime(tmp_path / "old.parquet", (10**9, 10**9))
    (tmp_path / "old.parquet").rename(tmp_path / "arrivals" / "old.parquet")
    assert len(run_with_batches(job)) == 1


def test_restart_with_different_settings_is_rejected(spark, tmp_path):
    calls.ErrorBurstStream(spark, str(tmp_path))
    with pytest.raises(ValueError, match="gap_seconds"):
        calls.ErrorBurstStream(spark, str(tmp_path), gap_seconds=600)
