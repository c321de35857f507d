"""A Parquet table partitioned by key bucket, where updates read and rewrite only affected buckets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.operators.salting import join_lookup
from scoreloom.sources.storage import read_folders, scratch_tables
from scoreloom.sources.tables import cast_to_schema
from scoreloom.sources.versions import publish, list_published_folders

_BUCKET_COLUMN = "key_bucket"


def id_range_index(name: str, width: int) -> Column:
    """Return the index of the range of ``width`` consecutive values that contains each ID."""
    return F.call_function("div", F.col(name).cast("long"), F.lit(width))


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per key. Writes are atomic, so a failure leaves the previous version.

    ``key_range`` maps the first key column to a range index, and ranges are assigned round-robin
    to ``buckets`` buckets. If the key increases over time, a load affects only a few buckets, plus
    at most one per late-arriving row. Neither value may change once the table contains data.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    key_range: Column
    buckets: int = 4096

    def __post_init__(self) -> None:
        if any(
            f"/{_BUCKET_COLUMN}=" not in path
            for path in list_published_folders(self.spark, self.location)
        ):
            raise ValueError(
                f"{self.location} holds a table without key buckets; load it anew"
            )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(None)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, whose columns must be a prefix of the key."""
        stored_df = self._read(self._touched(keys_df))
        if len(keys_df.columns) == len(self.keys):
            return stored_df.join(keys_df.distinct(), keys_df.columns, "semi").select(
                *self.schema.names
            )
        # Any number of rows can share a key prefix, so this join may be skewed.
        prefix = F.struct(*keys_df.columns).alias("_prefix")
        rows_df = stored_df.select("*", prefix)
        prefixes_df = keys_df.distinct().select(prefix)
        return join_lookup(rows_df, prefixes_df, "_prefix", "semi").drop("_prefix")

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
    ) -> None:
        """Rewrite the affected buckets by applying ``combine`` to their existing and new rows.

        ``combine`` must not modify keys. ``updates_df`` is read twice, first for its keys only.
        """
        if affected_buckets := self._touched(updates_df):
            union_df = self._read(affected_buckets).unionByName(
                updates_df, allowMissingColumns=True
            )
            self._replace(affected_buckets, combine(union_df))

    def upsert(self, updates_df: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert ``updates_df`` and remove any other keys in ``delete``. Keys must not be null."""
        with scratch_tables(self.spark) as materialize:
            updates_df = materialize(updates_df.select(*self.schema.names))
            keys_df = updates_df.select(*self.keys)
            if delete is not None:
                keys_df = keys_df.union(delete.select(*self.keys))
            if affected_buckets := self._touched(keys_df):
                unchanged_df = self._read(affected_buckets).join(
                    keys_df, list(self.keys), "anti"
                )
                self._replace(affected_buckets, unchanged_df.unionByName(updates_df))

    def _bucket(self) -> Column:
        return F.pmod(self.key_range, F.lit(self.buckets)).alias(_BUCKET_COLUMN)

    def _touched(self, df: DataFrame) -> set[str]:
        bucket_rows = df.select(self._bucket()).distinct().collect()
        return {f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_rows}

    def _read(self, buckets: set[str] | None) -> DataFrame:
        folders = list_published_folders(self.spark, self.location, buckets)
        return read_folders(self.spark, folders, self.schema)

    def _replace(self, buckets: set[str], df: DataFrame) -> None:
        bucketed_df = cast_to_schema(df, self.schema).select(
            *self.schema.names, self._bucket()
        )
        # Rebalancing writes one file per small bucket and splits large buckets across tasks.
        output_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, self.keys[0]
        )
        with publish(self.spark, self.location, buckets) as folder:
            output_df.write.partitionBy(_BUCKET_COLUMN).parquet(folder)
