import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from scoreloom.plans import exports, ingest
from scoreloom.schemas import LONG, RESULTS_SCHEMA, TEXT, build_schema
from scoreloom.sources import workbook_scan
from scoreloom.sources.storage import save_table
from scoreloom.sources.versions import get_current_folder
from scoreloom.sources.workbook_scan import scan_workbooks
from tests.brute_force import parse_result_sheet
from tests.support import (
    assert_same_rows,
    rows,
    read_records,
)
from tests.workbook_files import build_workbook, zip_workbook

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [*'a 答🙂&<>"=\r\n\t\x00\x1f_', "_x0041_", "_x005F", "]]>", chr(0xFFFF)]
    ),
    max_size=5,
).map("".join)


def read_stored_sheets(data_dir: str) -> dict:
    files = read_records(data_dir, "result_workbooks")
    return {file["workbook_id"]: parse_result_sheet(file["content"]) for file in files}


def test_scan_reads_all_rows_and_reports_unreadable_files(spark, data_dir, tmp_path):
    sheets = read_stored_sheets(data_dir)
    expected = [
        (workbook_id, index, *row.values())
        for workbook_id, sheet in sheets.items()
        if sheet
        for index, row in sheet[1].items()
    ]
    assert_same_rows(ingest.scan_workbooks(spark, data_dir, str(tmp_path)), expected)
    unreadable_df = spark.read.parquet(
        f"{get_current_folder(spark, str(tmp_path))}/unreadable"
    )
    assert {row[0] for row in rows(unreadable_df)} == {
        i for i, sheet in sheets.items() if not sheet
    }


def test_large_sheet_spills_to_disk_and_is_discarded_on_late_error():
    schema = pa.schema(
        {"workbook_id": pa.int64(), "problem": pa.string(), "cell": pa.string()}
    )

    def generate_rows(corrupt: bool):
        yield from ((f"{n:0200}",) for n in range(200_000))
        if corrupt:
            raise ValueError("cut short")

    baseline_bytes = pa.total_allocated_bytes()
    count = 0
    for batch in workbook_scan._read_batches_atomically(
        1, generate_rows(corrupt=False), schema
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 5_000_000
        assert list(map(int, batch["cell"].to_pylist())) == list(
            range(count, count + len(batch))
        )
        count += len(batch)
    assert count == 200_000
    (error_batch,) = workbook_scan._read_batches_atomically(
        1, generate_rows(corrupt=True), schema
    )
    assert error_batch.to_pylist() == [
        dict(workbook_id=1, problem="ValueError: cut short", cell=None)
    ]


def test_union_keeps_all_calls_from_both_sources(spark, data_dir):
    calls = read_records(data_dir, "call_results") + [
        {"workbook_id": workbook_id, **row}
        for workbook_id, sheet in read_stored_sheets(data_dir).items()
        if sheet
        for row in sheet[1].values()
    ]
    expected = [
        tuple(map(call.get, ["batch_id", "workbook_id", *RESULTS_SCHEMA.names]))
        for call in calls
        if (call["question"], call["status"]) != ("【统计】", None)
    ]
    assert_same_rows(ingest.union_results(spark, data_dir), expected)


def test_scan_parses_cells_from_third_party_writers(spark, tmp_path):
    strings_xml = (
        "<si><t>a</t></si><si><t>n</t></si><si><t>答</t><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row><c t="s"><v>2</v></c><c r="AB2"><v>2E2</v></c></row>'
        '<row r="5"><c t="str"><f>A1</f><v>a_x000D_</v></c><c r="AB5" t="e"><v>#N/A</v></c></row>'
        '<row r="6"><c r="A6" s="1"/></row>'
        '<row><c t="inlineStr"><is><t>_xD83D__xDE42_</t></is></c></row>'
    )
    (tmp_path / "good.xlsx").write_bytes(zip_workbook(rows_xml, strings_xml))
    # Deliberately corrupt sheet: valid rows followed by truncated XML.
    (tmp_path / "cut.xlsx").write_bytes(zip_workbook(rows_xml + "<row><c", strings_xml))
    df = scan_workbooks(spark, str(tmp_path), build_schema(a=TEXT, n=LONG)).drop(
        "workbook_id"
    )
    assert rows(df) == [(0, "答", 200), (3, "a\r", None), (5, "🙂", None)]


def test_scan_raises_on_missing_location(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_workbooks(spark, f"{tmp_path}/absent", RESULTS_SCHEMA)


def assert_split_in_order(workbooks, ids: dict, max_rows: int) -> None:
    expected = [
        (name, i, n // max_rows) for name in ids for n, i in enumerate(ids[name])
    ]
    assert_same_rows(workbooks.rows.select("name", "id", "_part"), expected)


def test_control_totals_cover_all_workbooks_per_model(spark, odd_dir, tmp_path):
    unsplit_df = exports.export_model_workbooks(spark, odd_dir, str(tmp_path))
    split_df = exports.export_model_workbooks(
        spark, odd_dir, str(tmp_path), max_rows=100
    )
    assert_same_rows(split_df.drop("workbooks"), rows(unsplit_df.drop("workbooks")))
    files = list(Path(get_current_folder(spark, str(tmp_path))).glob("*.xlsx"))
    assert (
        len(files) == sum(count for (count,) in rows(split_df.select("workbooks"))) > 30
    )


def test_schema_is_inferred_from_all_workbooks(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook([["n", "x", "问.题"], [200.0, 1, "q"]])
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook([["n", "x", "ok", "none"], ["", 1.5, True]])
    )
    (tmp_path / "c.xlsx").write_text("not a workbook")
    df = scan_workbooks(spark, str(tmp_path)).drop("workbook_id", "row_index")
    assert df.columns == ["n", "x", "ok", "问.题", "none"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert_same_rows(df, [(200, 1.0, None, "q", None), (None, 1.5, True, None, None)])

    (tmp_path / "d.xlsx").write_bytes(build_workbook([["ok"], ["yes"]]))
    with pytest.raises(ValueError, match="'ok' mixes"):
        scan_workbooks(spark, str(tmp_path))
