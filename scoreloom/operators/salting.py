"""Salted joins between two large tables with skewed join keys.

Spark's skew join handling only considers input bytes, so it misses keys with a modest input and
a huge output, and it does not apply next to an aggregation. This module salts the rows of hot
keys into buckets that are joined separately. All other keys join as usual.
Salts are whole-row hashes, so they are deterministic on task retry; rows should include an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.session import fits_broadcast, get_shuffle_partitions

# A key is salted if its join cost exceeds this fraction of the average cost per task.
_HOT_KEY_TASK_FRACTION = 1 / 16


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, rows_per_salt: int = 1024
) -> DataFrame:
    """Inner join two tables where a key may have many rows on either or both sides."""
    tagged_keys = left.select(on, F.lit(True).alias("_left")).union(
        right.select(on, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(on).agg(
        F.count_if("_left").alias("left"), F.count_if(~F.col("_left")).alias("right")
    )
    return _join_salted(left, right, on, "inner", key_counts, rows_per_salt)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Left, inner or semi join to a lookup with unique keys: broadcast if small, else salted."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)
    key_counts = facts.groupBy(on).agg(
        F.count("*").alias("left"), F.lit(1).alias("right")
    )
    return _join_salted(facts, lookup, on, how, key_counts, rows_per_salt)


def _join_salted(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    key_counts: DataFrame,
    rows_per_salt: int,
) -> DataFrame:
    spark = left.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    salted_key = [on, "_left", "_right"]
    cost = (F.col("left") + 1.0) * (F.col("right") + 1.0)
    # At most num_partitions / _HOT_KEY_TASK_FRACTION keys can exceed this threshold.
    is_hot = cost > key_counts.agg(F.sum(cost)).scalar() * (
        _HOT_KEY_TASK_FRACTION / num_partitions
    )
    hot_keys = key_counts.filter(
        is_hot & (F.greatest("left", "right") > rows_per_salt)
    ).select(column(on).alias("_key"), F.struct("left", "right").alias("_rows"))
    hot_key_table = hot_keys.toArrow()
    if not hot_key_table.num_rows:
        return left.join(right, on, how)
    hot_key_lookup = F.broadcast(spark.createDataFrame(hot_key_table, hot_keys.schema))

    def num_salts(side: str) -> Column:
        required = F.ceil(F.col("_rows")[side] / rows_per_salt)
        return F.least(F.greatest(required, F.lit(1)), F.lit(4 * num_partitions))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # A fixed partition count stops AQE from coalescing partitions whose input looks small.
        return (
            df.join(hot_key_lookup, column(on).eqNullSafe(F.col("_key")), "left")
            .withColumn(
                f"_{side}",
                F.pmod(F.xxhash64(*map(column, df.columns)), num_salts(side)),
            )
            .withColumn(
                f"_{other_side}",
                F.explode(F.sequence(F.lit(0), num_salts(other_side) - 1)),
            )
            .drop("_key", "_rows")
            .repartition(num_partitions, *salted_key)
        )

    # Size estimates ignore the rows replicated by salting, so neither side may be broadcast.
    salted_left = add_salt(left, "left", "right")
    salted_right = add_salt(right, "right", "left")
    return salted_left.join(salted_right.hint("merge"), salted_key, how).drop(
        "_left", "_right"
    )
