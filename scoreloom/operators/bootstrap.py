"""Bootstrap confidence intervals whose resampling cost is independent of the row count.

A Poisson bootstrap gives every row an independent Poisson(1) weight in each resample. Rows with
the same value have a combined weight of Poisson(count), so only a histogram is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.operators.aggregates import groups
from scoreloom.schemas import DOUBLE, LONG, build_schema

# Each resampling call handles a band of at most 2 ** _BAND_BITS distinct values of a group.
_BAND_BITS = 10


def bootstrap_means(
    df: DataFrame,
    by: str,
    col_name: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean of an integer column and its bootstrap confidence interval per group.

    Returns ``value_count``, ``mean``, ``ci_low`` and ``ci_high``. The resamples depend only on the
    seed and the group's values, not on partitioning or row order.
    """
    histogram_df = groups(df, [by, col_name]).count().toDF("group", "value", "count")
    seeded_df = histogram_df.withColumn(
        "seed", F.xxhash64("group", F.shiftright("value", _BAND_BITS), F.lit(seed))
    )
    resample_schema = StructType(
        [
            seeded_df.schema["group"],
            *build_schema(resample=LONG, weight=LONG, sum=DOUBLE),
        ]
    )
    exact_sum = F.sum(F.col("sum").cast("decimal(38,0)")).cast("double")
    means_df = (
        seeded_df.groupBy("group", "seed")
        .applyInArrow(lambda bins: _draw(bins, resamples), resample_schema)
        .groupBy("group", "resample")
        .agg(
            F.sum("weight").alias("n"),
            F.try_divide(exact_sum, F.sum("weight")).alias("mean"),
        )
    )
    is_original = F.col("resample") == 0
    tail_prob = (1 - confidence) / 2
    ci_bounds = F.percentile(
        F.when(~is_original, F.col("mean")), [tail_prob, 1 - tail_prob]
    )
    return means_df.groupBy(F.col("group").alias(by)).agg(
        F.max(F.when(is_original, F.col("n"))).alias("value_count"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def _draw(bins: pa.Table, resamples: int) -> pa.Table:
    """Compute the total weight and weighted sum of one band of values for each resample.

    Resample 0 is the original data.
    """
    bins = bins.sort_by("value")
    counts = bins["count"].to_numpy()
    values = bins["value"].to_numpy().astype(float)
    rng = np.random.default_rng(bins["seed"][0].as_py() % 2**64)
    weights = np.vstack([counts, rng.poisson(counts, (resamples, len(counts)))])
    return pa.table(
        {
            "group": pa.repeat(bins["group"][0], len(weights)),
            "resample": np.arange(len(weights)),
            "weight": weights.sum(axis=1),
            "sum": weights @ values,
        }
    )
