"""Approximate aggregations with known error bounds, using single-pass, bounded-size summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.operators.aggregates import groups
from scoreloom.operators.bootstrap import bootstrap_means
from scoreloom.operators.filters import filter_present
from scoreloom.operators.summaries import data_rows
from scoreloom.session import get_task_slots
from scoreloom.sources.tables import read_table
from scoreloom.sources.versions import resolve_output_location, publish_table

TOKEN_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_token_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 4_096
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of token usage per model.

    Uses a KLL sketch of the exact values. Rank error is below ``3 / accuracy`` at 99% confidence.
    """
    evals_with_tokens = filter_present(read_table(spark, data_dir, "evals"), "tokens")
    sketch = F.kll_sketch_agg_bigint("tokens", accuracy)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(TOKEN_QUANTILES.values()))
    )
    return groups(evals_with_tokens, ["model"]).agg(
        F.count("*").alias("value_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(TOKEN_QUANTILES)],
    )


def prompt_sketches(evals: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of prompts per model and category (~0.8% error at 14 bits)."""
    return groups(filter_present(evals, "prompt_id"), ["model", "category"]).agg(
        F.count("*").alias("answers"),
        F.hll_sketch_agg("prompt_id", precision_bits).alias("sketch"),
    )


def coverage_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct prompts per category and per model. The input may union several loads."""
    distinct_prompts = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    per_category = sketches.groupBy("model", "category").agg(
        F.sum("answers").alias("answers"), distinct_prompts.alias("category_prompts")
    )
    return per_category.join(
        sketches.groupBy("model").agg(distinct_prompts.alias("model_prompts")), "model"
    )


def approx_prompt_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct prompts per model, and publish the sketches for later merging."""
    sketches = prompt_sketches(read_table(spark, data_dir, "evals"))
    published = publish_table(
        sketches, resolve_output_location(spark, output, "prompt_sketches")
    )
    return coverage_from_sketches(published)


FREQUENT_QUESTIONS_SQL = """
SELECT question, count(*) AS calls_estimate, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM call_results WHERE question <> '【统计】' OR (question IS NOT NULL AND status IS NOT NULL)
GROUP BY question QUALIFY 200 * calls_estimate >= total_calls
"""


def frequent_questions(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find questions that account for at least ``share`` of all calls, as caching candidates.

    A frequent-items summary of ``1 / share`` entries has no false negatives. A second scan computes
    exact counts for those candidates only, so the long tail of rare questions is never shuffled.
    """
    calls = filter_present(
        data_rows(read_table(spark, data_dir, "call_results")), "question"
    )
    # Coalesce to reduce the number of per-partition summaries to merge.
    frequent_items = calls.coalesce(4 * get_task_slots(spark)).freqItems(
        ["question"], share
    )
    candidate = F.when(
        F.col("question").isin(frequent_items.first()[0]), F.col("question")
    )
    counts = calls.groupBy(candidate.alias("question")).agg(
        F.count("*").alias("calls_estimate")
    )
    total_calls = F.sum("calls_estimate").over(Window.partitionBy())
    candidate_counts = filter_present(
        counts.withColumn("total_calls", total_calls), "question"
    )
    return candidate_counts.filter(
        F.col("calls_estimate") / F.col("total_calls") >= share
    )


def bootstrap_score_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each model's mean score with a 95% bootstrap confidence interval."""
    intervals = bootstrap_means(
        read_table(spark, data_dir, "evals"), "model", "score", seed=seed
    )
    return intervals.withColumnsRenamed(
        {"value_count": "answers", "mean": "score_mean"}
    )
