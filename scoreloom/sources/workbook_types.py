"""Per-workbook type inference and loading for workbooks without a declared schema."""

from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from scoreloom.functions.sheet_cells import TEXT_MARK, cell_text, cell_value
from scoreloom.schemas import LONG, TEXT, build_schema
from scoreloom.sources.workbook_scan import map_files, profile_sheet_columns
from scoreloom.sources.xlsx import first_sheet_rows

_CELLS_SCHEMA = build_schema(row_index=LONG, cells=ArrayType(TEXT))


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Return ``profile_sheet_columns`` output with the narrowest ``inferred_type`` for each column.

    The type is ``bigint``, ``double``, ``boolean``, ``string`` for text or mixed columns, or null
    for empty columns. Text cells are never parsed as other types, and booleans are not numeric.
    """
    cell_types = F.col("cell_types")
    narrowest_type = (
        F.when(F.size(cell_types) <= 1, F.get(cell_types, 0))
        .when(
            F.forall(cell_types, lambda cell_type: cell_type.isin("bigint", "double")),
            "double",
        )
        .otherwise("string")
    )
    return profile_sheet_columns(files_df).withColumn("inferred_type", narrowest_type)


def load_workbook(files_df: DataFrame, workbook_id: int | str) -> DataFrame:
    """Load one workbook as ``row_index`` followed by its own columns, with inferred types.

    In mixed columns, numbers and booleans become strings so that no value is lost. Duplicate column
    names (case-insensitive) are suffixed with their position. Empty rows are dropped.
    """
    file_df = files_df.filter(F.col("workbook_id") == workbook_id)
    if file_df.isEmpty():
        raise FileNotFoundError(f"no workbook {workbook_id!r}")
    # Safe to collect: there is only one row per column of a single sheet.
    columns = sorted(
        infer_column_types(file_df).collect(), key=lambda row: row.position
    )
    used_names, value_cols = {"row_index"}, []
    for index, column in enumerate(columns):
        if column.problem:
            raise ValueError(
                f"workbook {workbook_id!r} is unreadable: {column.problem}"
            )
        name = column.column_name
        while name.lower() in used_names:
            name += f"_{column.position}"
        used_names.add(name.lower())
        cell = F.get("cells", index)
        data_type = DataType.fromDDL(column.inferred_type or "string")
        value_cols.append(
            (
                cell_text(cell) if data_type == TEXT else cell_value(cell, data_type)
            ).alias(name)
        )
    positions = [column.position for column in columns]
    cells_df = map_files(
        file_df, lambda content: _iter_selected_cells(content, positions), _CELLS_SCHEMA
    )
    return cells_df.select("row_index", *value_cols)


def _iter_selected_cells(
    content: BinaryIO, positions: Sequence[int]
) -> Iterator[tuple]:
    for row_number, row in first_sheet_rows(content):
        cells = [
            None if cell == TEXT_MARK else cell for cell in map(row.get, positions)
        ]
        if row_number > 1 and any(cells):
            yield row_number - 2, cells
