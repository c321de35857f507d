"""Pairwise wins and losses between models on their shared prompts.

A self-join on the prompt would produce and shuffle one row per prompt and model pair. Instead,
each task builds a bounded prompt-by-model matrix and emits only per-pair aggregates.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.filters import filter_present
from scoreloom.session import get_shuffle_partitions, get_task_slots

_PAIR_STATS_SCHEMA = (
    "model_a string, model_b string, shared_prompts long, wins_a long, wins_b long, "
    "sum_a double, sum_b double"
)
# A top-k sketch of this size finds every prompt with more than about 0.1% of the rows.
_TRACKED_PROMPTS = 3_000


def mean_scores_by_prompt(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean score per model and prompt as ``result``, including repeated answers."""
    valid_scores = filter_present(scores, "model", "prompt_id", "score")
    return valid_scores.groupBy(*by, "prompt_id", "model").agg(
        F.avg("score").alias("result")
    )


def head_to_head(
    scores: DataFrame, models_per_block: int = 256, prompts_per_bucket: int = 20_000
) -> DataFrame:
    """Return wins, ties and mean results for each model pair, over the prompts they share.

    Prompts are hashed into buckets and models into blocks; each matrix covers one bucket and two
    blocks. If all models fit in one block, no rows are replicated. Raw scores are then shuffled
    directly to their bucket, unless there are enough repeats that pre-aggregating shuffles less.
    """
    valid_scores = filter_present(scores, "model", "prompt_id", "score")
    num_models, num_prompts, num_results, num_rows, top_prompts = valid_scores.agg(
        *map(
            F.approx_count_distinct,
            ["model", "prompt_id", F.xxhash64("model", "prompt_id")],
        ),
        F.count("*"),
        F.expr(f"approx_top_k(prompt_id, {_TRACKED_PROMPTS}, {_TRACKED_PROMPTS})"),
    ).first()
    num_blocks = max(1, math.ceil(num_models / models_per_block))
    num_buckets = max(
        4 * get_task_slots(scores.sparkSession),
        math.ceil(num_prompts / prompts_per_bucket),
    )
    hot_threshold = num_rows / max(
        num_buckets, get_shuffle_partitions(scores.sparkSession)
    )
    hot_counts = {
        prompt: count for prompt, count in top_prompts if count > hot_threshold
    }
    # Pre-aggregating shuffles every result at least twice.
    if num_blocks == 1 and num_rows - sum(hot_counts.values()) <= 2 * num_results:
        pair_stats = _compare_raw_scores(valid_scores, num_buckets, list(hot_counts))
    else:
        pair_stats = _compare_mean_scores(
            mean_scores_by_prompt(valid_scores), num_buckets, num_blocks
        )
    shared_prompts = F.sum("shared_prompts")
    wins_a = F.sum("wins_a")
    wins_b = F.sum("wins_b")
    return pair_stats.groupBy("model_a", "model_b").agg(
        shared_prompts.alias("shared_prompts"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        (shared_prompts - wins_a - wins_b).alias("ties"),
        (F.sum("sum_a") / shared_prompts).alias("mean_a"),
        (F.sum("sum_b") / shared_prompts).alias("mean_b"),
    )


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("prompt_id"), F.lit(num_buckets))


def _compare_raw_scores(
    valid_scores: DataFrame, num_buckets: int, hot_prompts: Sequence
) -> DataFrame:
    """Average and compare each bucket in one task, pre-aggregating hot prompts to avoid skew."""
    scores = valid_scores.select("prompt_id", "model", "score")
    is_hot = F.col("prompt_id").isin(*hot_prompts)
    preaggregated = scores.filter(~is_hot).union(
        mean_scores_by_prompt(scores.filter(is_hot))
    )
    bucket = _bucket(num_buckets).cast("int")
    partitioned = preaggregated.repartitionById(num_buckets, bucket).withColumn(
        "bucket", bucket
    )
    return (
        mean_scores_by_prompt(partitioned, ["bucket"])
        .drop("bucket")
        .mapInArrow(_compare_partition, _PAIR_STATS_SCHEMA)
    )


def _compare_mean_scores(
    mean_scores: DataFrame, num_buckets: int, num_blocks: int
) -> DataFrame:
    """Replicate each mean score to its block pairs and compute pair statistics per bucket."""
    replicated = (
        mean_scores.withColumn("bucket", _bucket(num_buckets))
        .withColumn("block", F.pmod(F.xxhash64("model"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    return replicated.groupBy("bucket", "low", "high").applyInArrow(
        _compute_pair_stats, _PAIR_STATS_SCHEMA
    )


def _compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield from _compute_pair_stats(pa.Table.from_batches(batch_list)).to_batches()


def _compute_pair_stats(rows: pa.Table) -> pa.Table:
    model_names = rows["model"].unique().sort()
    model_idx = pc.index_in(rows["model"], model_names).to_numpy()
    prompt_ids, prompt_idx = np.unique(
        rows["prompt_id"].to_numpy(), return_inverse=True
    )
    score_matrix = np.full((len(prompt_ids), len(model_names)), np.nan)
    score_matrix[prompt_idx, model_idx] = rows["result"].to_numpy()
    has_score = ~np.isnan(score_matrix)
    indicator = has_score.astype(float)
    shared_counts = (indicator.T @ indicator).astype(np.int64)
    score_sums = np.nan_to_num(score_matrix).T @ indicator
    wins = np.empty_like(shared_counts)
    for index in range(len(model_names)):
        prompt_scores = score_matrix[has_score[:, index]]
        wins[index] = (prompt_scores[:, [index]] > prompt_scores).sum(axis=0)

    pair_mask = np.triu(shared_counts > 0, k=1)
    if "block" in rows.column_names and rows["low"][0] != rows["high"][0]:
        # Skip pairs within the same block; they are counted in that block's own matrix.
        block_ids = np.empty(len(model_names), np.int64)
        block_ids[model_idx] = rows["block"].to_numpy()
        pair_mask &= block_ids[:, None] != block_ids
    a, b = np.nonzero(pair_mask)
    return pa.table(
        {
            "model_a": model_names.take(a),
            "model_b": model_names.take(b),
            "shared_prompts": shared_counts[a, b],
            "wins_a": wins[a, b],
            "wins_b": wins[b, a],
            "sum_a": score_sums[a, b],
            "sum_b": score_sums[b, a],
        }
    )
