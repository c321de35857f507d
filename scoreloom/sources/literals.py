"""Create small lookup DataFrames from Python literals."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with one row per mapping. Missing fields are null; unknown fields raise.

    Converting through Arrow embeds the rows in the query plan, so the optimizer knows their size.
    """
    records = list(records)
    unknown_fields = {name for record in records for name in record} - set(schema.names)
    if unknown_fields:
        raise ValueError(f"fields that are not in the schema: {sorted(unknown_fields)}")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from one list of values per column. The lists must have equal length."""
    lengths = {name: len(values) for name, values in columns.items()}
    if len(set(lengths.values())) > 1:
        raise ValueError(f"columns differ in length: {lengths}")
    return from_records(
        spark, (dict(zip(columns, row)) for row in zip(*columns.values())), schema
    )
