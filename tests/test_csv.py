import csv
import io
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.plans import ingest
from scoreloom.schemas import LONG, SCORES_SCHEMA, TEXT, build_schema
from scoreloom.sources import deliveries
from scoreloom.sources.csv_files import scan_csv, scan_exported_csv, sink_csv
from scoreloom.sources.versions import get_current_folder, publish
from tests.brute_force import parse_valid_scores
from tests.support import assert_same_rows, make_df, rows, read_records, write_tables

BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_TEXT = st.text(f'a 答🙂,"\\\r\n\t\x00\x01#{BOM}', max_size=6)


def test_scan_eval_csv_matches_python_csv_reader(spark, data_dir):
    expected = [
        (file["file_id"], *record)
        for file in read_records(data_dir, "eval_files")
        for record in parse_valid_scores(file["content"])
    ]
    assert_same_rows(ingest.scan_eval_csv(spark, data_dir), expected)


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    content = "model,score\na,1\nb\nc,1.5\nd,2,3\n"
    data_dir = write_tables(tmp_path, eval_files=[{"file_id": 7, "content": content}])
    ingest.scan_eval_csv(spark, data_dir, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(
        f"{get_current_folder(spark, f'{tmp_path}/out')}/accepted=false"
    )
    assert_same_rows(
        quarantine_df.select("file_id", "record_no", "reason", "record"),
        [
            (7, 2, "wrong_width", "b"),
            (7, 3, "bad_value", "c,1.5"),
            (7, 4, "wrong_width", "d,2,3"),
        ],
    )


def test_unbalanced_quotes_and_large_fields_do_not_drop_records(spark):
    large_field = 'x"\n,' * 200_000
    escaped = large_field.replace('"', '""')
    content = f'model,score\n5" disk,1\n"{escaped}",2\nlone\rreturn,3\n"open,4\nlast,5'
    files_df = make_df(spark, "file_id long, content string", [(1, content)])
    assert rows(
        deliveries.parse_deliveries(files_df, SCORES_SCHEMA).select("model", "score")
    ) == [
        ('5" disk', 1),
        (large_field, 2),
        ("lone\rreturn", 3),
        ('"open', 4),
        ("last", 5),
    ]


def test_reads_subfolders_and_quarantines_non_utf8_records(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv").write_bytes("category\n推理\n".encode())
    (tmp_path / "b.csv").write_bytes("category\n推理\n".encode("gbk"))
    records_df = deliveries.parse_deliveries(
        deliveries.read_deliveries(spark, str(tmp_path)), SCORES_SCHEMA
    )
    assert_same_rows(
        records_df.select("category", "reason"), [("推理", None), (None, "not_utf8")]
    )


def test_large_file_is_split_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = "model,score\n" + "".join(f"some model,{i}\n" for i in range(1, 100_001))
    (tmp_path / "large.csv").write_text(content)
    files_df = deliveries.read_deliveries(spark, str(tmp_path))
    records_df = deliveries.parse_deliveries(files_df, SCORES_SCHEMA).filter(
        "score = record_no"
    )
    partition_sizes = [
        size for _, size in rows(records_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 40_000


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        deliveries.read_deliveries(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("multiline", [False, True])
def test_scan_infers_wide_types_and_nulls(spark, tmp_path, multiline):
    path = tmp_path / "scores.csv"
    path.write_bytes(
        f'{BOM}模型,n,x,ok,none\r\n" a,""b""",1,1.5,True,NA\r\nn/a,,2,FALSE,'.encode()
    )
    df = scan_csv(spark, str(path), multiline=multiline)
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert df.columns[0] == "模型"
    assert rows(df) == [(' a,"b"', 1, 1.5, True, None), (None, None, 2.0, False, None)]


def test_scan_resolves_schema_columns_by_name_and_rejects_invalid_values(
    spark, tmp_path
):
    path = tmp_path / "scores.csv"
    schema = build_schema(model=TEXT, score=LONG)
    path.write_text("score,note,model\n85.0,x,a\n")
    assert rows(scan_csv(spark, str(path), schema)) == [("a", 85)]
    path.write_text("score,note,model\n87.5,x,a\n")
    with pytest.raises(Exception, match="score must be bigint, not 87.5"):
        scan_csv(spark, str(path), schema).collect()


@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, min_size=200, max_size=400))
@example(texts=["NA", "x" * 50_000, '\x00\x00"\x00', "\r", "a\r\nb", '""', '\\"', " "])
def test_export_round_trips_through_python_and_spark_readers(
    spark, tmp_path_factory, texts
):
    folder = tmp_path_factory.mktemp("export") / "csv"
    records = [(text, i, i % 2 == 0, text) for i, text in enumerate(texts)]
    df = make_df(spark, "first string, id long, even boolean, last string", records)
    sink_csv(df, str(folder))

    written = []
    for path in sorted(Path(folder).glob("*.csv")):
        header, *body = csv.reader(io.StringIO(path.read_bytes().decode(), newline=""))
        assert header == [f"{BOM}first", "id", "even", "last"]
        written += body
    assert written == [
        [text or "", str(i), str(even), text or ""] for text, i, even, _ in records
    ]
    expected = [(text or None, i, even, text or None) for text, i, even, _ in records]
    assert_same_rows(scan_exported_csv(spark, str(folder), df.schema), expected)


def test_scan_reads_only_current_output_version(spark, tmp_path):
    for row_count in (3, 1):
        with publish(spark, str(tmp_path)) as folder:
            sink_csv(spark.range(row_count), folder)
    assert rows(scan_csv(spark, str(tmp_path))) == [(0,)]
    assert scan_csv(spark, f"{tmp_path}/v*").count() == 4


def test_empty_and_non_empty_files_use_same_file_id_format(spark, tmp_path):
    record_counts = {
        f"{tmp_path}/{name}{count}.csv": count
        for name in ("a b", "分%41+")
        for count in (0, 1)
    }
    for path, count in record_counts.items():
        Path(path).write_text("model\nm\n" * count)
    audit_df = deliveries.audit_deliveries(
        deliveries.read_deliveries(spark, str(tmp_path)), SCORES_SCHEMA
    )
    expected = [(f"file:{path}", count) for path, count in record_counts.items()]
    assert_same_rows(audit_df.select("file_id", "records"), expected)
