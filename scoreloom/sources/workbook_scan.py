"""Read collections of XLSX workbooks as typed tables. Each task parses a subset of the files."""

import io
import shutil
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal, InvalidOperation
from itertools import batched
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scoreloom.functions.sheet_cells import (
    BOOLEAN_MARK,
    NUMBER_MARK,
    TEXT_MARK,
    cell_value,
)
from scoreloom.schemas import INT, LONG, TEXT, build_schema
from scoreloom.sources.storage import open_file_system
from scoreloom.sources.tables import read_files
from scoreloom.sources.xlsx import first_sheet_rows

_HEADER_INDEX = -1
_ROWS_PER_BATCH = 4096
_SHEET_COLUMNS = 16_384
# Downloaded files and buffered rows above this size spill to the task's temporary directory.
_SPOOL_BYTES = 1 << 20
_STRING_ARRAY = ArrayType(TEXT)
_ROWS_SCHEMA = build_schema(row_index=LONG, header=_STRING_ARRAY, cells=_STRING_ARRAY)
_COLUMNS_SCHEMA = build_schema(
    position=INT, column_name=TEXT, cell_types=_STRING_ARRAY, non_null=LONG
)


def read_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Read ``workbook_id`` and ``content`` from a workbook directory or Parquet table of files."""
    return read_files(spark, location, "workbook_id", "xlsx")


def is_header() -> Column:
    """Return a predicate that matches each file's header row in ``parse_workbooks`` output."""
    return F.col("row_index") == _HEADER_INDEX


def parse_workbooks(
    files_df: DataFrame, schema: StructType, verbatim: bool = False
) -> DataFrame:
    """Parse the first sheet of each file using the schema, and add one header row per file.

    Columns are matched by name, and missing columns are null. ``row_index`` is the sheet row number
    minus 2. Unless ``verbatim`` is set, empty strings become null and empty rows are dropped.
    The header row lists the column names in ``header``. An unreadable file yields only a header
    row, with the error in ``problem``. An empty schema yields only header rows.
    """
    cells_df = map_files(
        files_df,
        lambda content: _iter_sheet_rows(content, schema.names, verbatim),
        _ROWS_SCHEMA,
    )
    value_cols = [
        cell_value(F.get("cells", i), f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    ]
    row_index = F.coalesce("row_index", F.lit(_HEADER_INDEX)).alias("row_index")
    return cells_df.select("workbook_id", row_index, *value_cols, "header", "problem")


def map_files(
    files_df: DataFrame,
    parse_file: Callable[[BinaryIO], Iterable[tuple]],
    row_schema: StructType,
) -> DataFrame:
    """Apply ``parse_file`` to each file, returning its rows or a single ``problem`` row on error.

    Files are read from the ``content`` column if present, otherwise from ``path`` via ``pyarrow.fs``.
    """
    source_col = "content" if "content" in files_df.columns else "path"
    id_type = files_df.schema["workbook_id"].dataType
    output_schema = StructType(
        [*build_schema(workbook_id=id_type, problem=TEXT), *row_schema]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook_id, file in zip(batch[0].to_pylist(), batch[1]):
                with (_open_local_copy if source_col == "path" else io.BytesIO)(
                    file.as_py()
                ) as content:
                    yield from _read_batches_atomically(
                        workbook_id, parse_file(content), arrow_schema
                    )

    return files_df.select("workbook_id", source_col).mapInArrow(
        parse_partition, output_schema
    )


@contextmanager
def _open_local_copy(path: str) -> Iterator[BinaryIO]:
    """Open a local copy of a file, so a failed transfer is not mistaken for a corrupt workbook."""
    fs, fs_path = open_file_system(quote(path, safe="/:@"))
    with SpooledTemporaryFile(_SPOOL_BYTES) as local_copy:
        with fs.open_input_stream(fs_path) as stream:
            shutil.copyfileobj(stream, local_copy, _SPOOL_BYTES)
        local_copy.seek(0)
        yield local_copy


def _iter_sheet_rows(
    content: BinaryIO, column_names: Sequence[str], verbatim: bool
) -> Iterator[tuple]:
    """Yield ``(row_index, header, cells)`` for each data row of a file, then for its header."""
    header, positions = {}, [None] * len(column_names)
    for row_number, cells in first_sheet_rows(content):
        if row_number == 1 or not verbatim:
            cells = {
                position: cell for position, cell in cells.items() if cell != TEXT_MARK
            }
        if row_number == 1:
            header = {position: cell[1:] for position, cell in sorted(cells.items())}
            first_position_by_name = {
                name: position for position, name in reversed(header.items())
            }
            positions = [first_position_by_name.get(name) for name in column_names]
        elif column_names and (cells or verbatim):
            yield row_number - 2, None, [cells.get(position) for position in positions]
    yield _HEADER_INDEX, list(header.values()), None


def _read_batches_atomically(
    workbook_id, rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer a file's rows until it is fully parsed, since any error invalidates all of them."""
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(_SPOOL_BYTES) as spool:
        with pa.ipc.new_stream(spool, schema, options=write_options) as writer:
            for batch in _read_batches_until_error(workbook_id, rows, schema):
                if batch["problem"][0].is_valid:
                    yield batch
                    return
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(
            spool, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _read_batches_until_error(
    workbook_id, rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    try:
        for chunk in batched(rows, _ROWS_PER_BATCH):
            metadata_cols = [workbook_id] * len(chunk), [None] * len(chunk)
            yield pa.record_batch([*metadata_cols, *zip(*chunk)], schema=schema)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise many different ZIP, XML, lookup and numeric errors.
        error_row = {
            "workbook_id": workbook_id,
            "problem": f"{type(error).__name__}: {error}",
        }
        yield pa.RecordBatch.from_pylist([error_row], schema)


def get_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the non-header rows from ``parse_workbooks`` output."""
    return parsed_df.filter(~is_header()).drop("header", "problem")


def get_unreadable_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable files and their errors from ``parse_workbooks`` output."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        "workbook_id", "problem"
    )


def infer_sheet_schema(files_df: DataFrame) -> StructType:
    """Infer a schema for the named columns of all readable workbooks, using every cell.

    A mix of integers and doubles is widened to double. Any other mix raises an error, since picking
    one type would lose some values; pass an explicit schema in that case.
    """
    profile_df = profile_sheet_columns(files_df).filter(F.col("problem").isNull())
    exploded_df = profile_df.withColumn("type", F.explode_outer("cell_types"))
    types_df = exploded_df.groupBy("column_name").agg(
        F.min("position").alias("first"), F.collect_set("type")
    )
    columns = types_df.orderBy("first", "column_name").take(_SHEET_COLUMNS + 1)
    if len(columns) > _SHEET_COLUMNS:
        raise ValueError(
            "the workbooks have more different columns than a sheet can hold"
        )
    schema = StructType()
    for name, _, cell_types in columns:
        widened_types = (
            set(cell_types) - {"bigint"} if "double" in cell_types else set(cell_types)
        )
        if len(widened_types) > 1:
            raise ValueError(f"column {name!r} mixes the types {sorted(widened_types)}")
        schema.add(
            name, DataType.fromDDL(widened_types.pop()) if widened_types else TEXT
        )
    return schema


def profile_sheet_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per file and named column, or a single ``problem`` row per unreadable file.

    ``position`` is 1 for column A, and duplicate names are kept. ``non_null`` counts the data cells
    that are neither missing nor empty strings, and ``cell_types`` lists their types. Cells are
    counted while the file is read, so only the aggregates leave the task.
    """
    return map_files(files_df, _count_cell_types, _COLUMNS_SCHEMA)


def _count_cell_types(content: BinaryIO) -> Iterator[tuple]:
    header, type_counts = {}, {}
    for row_number, row in first_sheet_rows(content):
        cells = {position: cell for position, cell in row.items() if cell != TEXT_MARK}
        if row_number == 1:
            header = cells
            type_counts = {position: Counter() for position in cells}
        else:
            for position in cells.keys() & type_counts.keys():
                type_counts[position][_infer_cell_type(cells[position])] += 1
    for position, counts in type_counts.items():
        yield position, header[position][1:], sorted(counts), counts.total()


def _infer_cell_type(cell: str) -> str:
    if cell[0] != NUMBER_MARK:
        return "boolean" if cell[0] == BOOLEAN_MARK else "string"
    try:
        value = Decimal(cell[1:])
    except InvalidOperation:
        return "string"
    is_integer = value.is_finite() and value == value.to_integral_value()
    return "bigint" if is_integer and -(2**63) <= value < 2**63 else "double"


def scan_workbooks(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read the data rows of all readable workbooks at a location. Raise if it does not exist.

    If no schema is given, it is inferred with an extra pass over the files.
    """
    files_df = read_workbooks(spark, location)
    if schema is None:
        schema = infer_sheet_schema(files_df)
    return get_data_rows(parse_workbooks(files_df, schema))
