"""Helpers shared by the tests."""

import json
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.schemas import TABLE_SCHEMAS
from scoreloom.sources.literals import from_records

# Trailing column pairs that identify results whose last column is a JSON string. Whitespace and
# escaping in that column may differ between equivalent results.
JSON_COLUMNS = {("timeout_seconds", "payload"), ("row_indexes", "records")}


def sample_data_dir(name: str) -> str:
    """Return the path of a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_df(spark: SparkSession, schema: str, values: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in values]
    return from_records(spark, records, struct)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all tables to a data directory. Omitted fields are null and omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, records: Sequence[Mapping]) -> None:
    """Write records to a single Parquet file using the named table's schema."""
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table as dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(_canonical_json(actual)), rows(_canonical_json(expected)))


def _canonical_json(table: pa.Table) -> pa.Table:
    if tuple(table.column_names[-2:]) not in JSON_COLUMNS:
        return table
    normalized = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table.columns[-1].to_pylist()
    ]
    return table.set_column(
        table.num_columns - 1, "json", pa.array(normalized, pa.string())
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Before execution, this is the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
