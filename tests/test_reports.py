from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoreloom.plans import rankings, selection
from scoreloom.sources.versions import get_current_folder
from tests.brute_force import parse_csv_records
from tests.support import rows
from tests.workbook_files import read_sheet


def read_sheets(folder: str) -> list[list[list]]:
    return [
        read_sheet(path.read_bytes()) for path in sorted(Path(folder).glob("*.xlsx"))
    ]


def read_csv_rows(folder: str, header: list[str]) -> list[list[str]]:
    contents = [
        path.read_bytes().decode() for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert all(
        text.startswith("\N{BYTE ORDER MARK}" + ",".join(header) + "\n")
        for text in contents
    )
    return [record for text in contents for record in parse_csv_records(text)[1:]]


def stringify_rows(table: list[list]) -> list[list[str]]:
    return [["" if value is None else str(value) for value in row] for row in table]


@pytest.fixture
def score_folder(tmp_path) -> str:
    folder = tmp_path / "scores"
    folder.mkdir()
    (folder / "2.csv").write_text("tokens,model,score,passed\n7,甲,70,True\n", "utf-8")
    (folder / "1.csv").write_text(
        "model,category,score,passed,tokens\n"
        "z,安全,90,True,5\nz,安全,九十,True,5\n甲,安全,80,False,\n",
        "utf-8-sig",
    )
    return str(folder)


def test_group_rows_writes_one_partition_per_category_in_input_order(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    selection.group_rows(spark, odd_dir, str(tmp_path))
    partition_dirs = list(
        Path(get_current_folder(spark, str(tmp_path))).glob("group_no=*")
    )
    assert len(partition_dirs) == 8
    for partition_dir in partition_dirs:
        files = sorted(
            partition_dir.glob("*/*.parquet"),
            key=lambda p: int(p.parent.name.split("=")[1]),
        )
        written_rows = [
            row for path in files for row in pq.read_table(path).to_pylist()
        ]
        assert len({row["category"] for row in written_rows}) == 1
        assert [row["position"] for row in written_rows] == list(
            range(1, len(written_rows) + 1)
        )


def test_model_comparison_is_written_with_chinese_column_names(
    spark, odd_dir, tmp_path
):
    rankings.two_model_comparison(spark, odd_dir, minimum=0, output=str(tmp_path))
    written_df = spark.read.parquet(get_current_folder(spark, str(tmp_path)))
    assert written_df.columns == ["任务", "模型A", "模型B"] and written_df.count() == 8
