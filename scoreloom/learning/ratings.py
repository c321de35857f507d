"""Model ratings that remain comparable when models were evaluated on different prompts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.learning.solver import LossTerms, fit_ratings
from scoreloom.operators.aggregates import groups
from scoreloom.operators.filters import filter_present
from scoreloom.operators.matchups import head_to_head
from scoreloom.operators.ordering import list_position
from scoreloom.sources.storage import scratch_tables
from scoreloom.sources.tables import read_table
from scoreloom.sources.versions import resolve_output_location, publish_table


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _with_model_index(models_df: DataFrame) -> DataFrame:
    return models_df.withColumn("model_no", list_position("model").cast("int") - 1)


def _odds_factor(ratings: np.ndarray) -> Column:
    return F.get(F.lit(np.exp(ratings)), F.col("model_no"))


def pairwise_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each model's Bradley-Terry strength from one game per model pair and shared prompt.

    The higher mean score wins a game, and a tie counts as half a win for each model. A model with
    twice another's strength is expected to win two out of three games against it.
    """

    def build_matchup_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"model_{side}").alias("model"),
            F.col(f"model_{opponent_side}").alias("rival"),
            F.col("shared_prompts").alias("games"),
            (F.col(f"wins_{side}") + F.col("ties") / 2).alias("wins"),
        )

    pairs_df = head_to_head(read_table(spark, data_dir, "evals"))
    sum_exprs = F.sum("games").alias("games"), F.sum("wins").alias("wins")
    with scratch_tables(spark) as materialize:
        matchups_df = materialize(
            pairs_df.select(
                F.inline(
                    F.array(
                        build_matchup_struct("a", "b"), build_matchup_struct("b", "a")
                    )
                )
            )
        )
        models_df = materialize(
            _with_model_index(matchups_df.groupBy("model").agg(*sum_exprs))
        )
        model_index_df = models_df.select("model", "model_no")
        indexed_df = matchups_df.join(model_index_df, "model").join(
            model_index_df.toDF("rival", "rival_no"), "rival"
        )
        training_df = materialize(indexed_df.drop("model", "rival"))
        ratings = fit_ratings(
            training_df, _compute_pairwise_loss_terms, models_df.count()
        )
        ratings_df = models_df.select(
            "model", "games", "wins", _odds_factor(ratings).alias("strength")
        )
        return publish_table(
            ratings_df, resolve_output_location(spark, output, "pairwise_ratings")
        )


def _compute_pairwise_loss_terms(
    batch: pa.RecordBatch, ratings: np.ndarray
) -> LossTerms:
    model_idx, opponent_idx, games, wins = (
        batch[name].to_numpy() for name in ("model_no", "rival_no", "games", "wins")
    )
    log_odds = ratings[model_idx] - ratings[opponent_idx]
    win_prob = _sigmoid(log_odds)
    variance = games * win_prob * (1 - win_prob)
    terms = (
        wins * np.logaddexp(0, -log_odds),
        games * win_prob - wins,
        variance,
        variance,
    )
    return LossTerms(*(np.bincount(model_idx, term, len(ratings)) for term in terms))


def ability_and_difficulty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Rasch model and return model abilities and prompt difficulties as odds factors.

    An answer's odds of passing are its model's factor divided by its prompt's. Given the abilities,
    each difficulty depends only on that prompt's verdicts. Tasks therefore solve for difficulties
    locally within each partition, and only the abilities are exchanged between iterations.
    """
    judged_df = filter_present(
        read_table(spark, data_dir, "evals"), "prompt_id", "passed"
    )
    count_exprs = F.count("*").alias("verdicts"), F.count_if("passed").alias("passes")
    counts_df = groups(judged_df, ["prompt_id", "model"]).agg(*count_exprs)
    sum_exprs = F.sum("verdicts").alias("verdicts"), F.sum("passes").alias("passes")
    # Each prompt row holds one cell per model, regardless of how often the prompt was answered.
    cells_expr = F.collect_list(F.struct("model_no", "verdicts", "passes")).alias(
        "cells"
    )
    with scratch_tables(spark) as materialize:
        models_df = materialize(
            _with_model_index(groups(judged_df, ["model"]).agg(*count_exprs))
        )
        cells_df = counts_df.join(models_df.select("model", "model_no"), "model")
        prompts_df = materialize(
            cells_df.groupBy("prompt_id").agg(*sum_exprs, cells_expr)
        )
        abilities = fit_ratings(
            prompts_df.select("cells"), _compute_verdict_loss_terms, models_df.count()
        )
        model_ratings_df = models_df.withColumn("odds_factor", _odds_factor(abilities))
        prompt_ratings_df = _with_difficulty(prompts_df, abilities)
        ratings_df = _format_ratings(model_ratings_df, "model", "model").union(
            _format_ratings(prompt_ratings_df, "prompt", "prompt_id")
        )
        return publish_table(
            ratings_df, resolve_output_location(spark, output, "ability_and_difficulty")
        )


def _format_ratings(ratings_df: DataFrame, kind: str, key_col: str) -> DataFrame:
    name_col = F.col(key_col).cast("string").alias("name")
    return ratings_df.select(
        F.lit(kind).alias("kind"), name_col, "verdicts", "passes", "odds_factor"
    )


def _with_difficulty(prompts_df: DataFrame, abilities: np.ndarray) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.exp(_fit_difficulties(batch, abilities))
            yield batch.drop_columns("cells").append_column(
                "odds_factor", pa.array(odds)
            )

    schema = "prompt_id long, verdicts long, passes long, odds_factor double"
    return prompts_df.mapInArrow(fit_partition, schema)


def _unpack_cells(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten the cells into arrays of prompt row index, model index, verdicts and passes."""
    cells = batch["cells"]
    fields = cells.flatten().flatten()
    return [array.to_numpy() for array in (cells.value_parent_indices(), *fields)]


def _fit_difficulties(batch: pa.RecordBatch, abilities: np.ndarray) -> np.ndarray:
    """Fit each prompt's difficulty with Newton's method, clipping steps to prevent divergence."""
    prompt_idx, model_idx, verdicts, passes = _unpack_cells(batch)
    ability = abilities[model_idx]
    difficulty = np.zeros(batch.num_rows)
    step = np.ones(batch.num_rows)
    while np.any(np.abs(step) > 1e-7):
        pass_prob = _sigmoid(ability - difficulty[prompt_idx])
        expected_passes = verdicts * pass_prob
        gradient = np.bincount(prompt_idx, expected_passes - passes) - difficulty
        step = np.clip(
            gradient / (np.bincount(prompt_idx, expected_passes * (1 - pass_prob)) + 1),
            -1,
            1,
        )
        difficulty += step
    return difficulty


def _compute_verdict_loss_terms(
    batch: pa.RecordBatch, abilities: np.ndarray
) -> LossTerms:
    prompt_idx, model_idx, verdicts, passes = _unpack_cells(batch)
    difficulty = _fit_difficulties(batch, abilities)
    log_odds = abilities[model_idx] - difficulty[prompt_idx]
    pass_prob = _sigmoid(log_odds)
    variance = verdicts * pass_prob * (1 - pass_prob)
    fisher_info = np.bincount(prompt_idx, variance)
    penalty_per_cell = difficulty**2 / 2 / np.bincount(prompt_idx)
    terms = (
        verdicts * np.logaddexp(0, log_odds)
        - passes * log_odds
        + penalty_per_cell[prompt_idx],
        verdicts * pass_prob - passes,
        variance,
        variance * (fisher_info / (fisher_info + 1))[prompt_idx],
    )
    return LossTerms(*(np.bincount(model_idx, term, len(abilities)) for term in terms))
