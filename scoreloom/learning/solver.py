"""Fit one rating per model to a materialized table by L2-regularized maximum likelihood.

Each iteration is one Spark pass in which every task reduces its partition to four values per model.
The optimizer is L-BFGS (Nocedal, 1980), with an initial Hessian approximation that accounts for the
data only weakly constraining a common shift of all ratings. It converges in about ten passes
instead of hundreds.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 500
_HISTORY_SIZE = 10


class LossTerms(NamedTuple):
    """Per-model negative log-likelihood terms and derivatives with respect to each rating.

    ``coupling`` is the part of ``curvature`` that cancels when all ratings shift equally.
    """

    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    coupling: np.ndarray


BatchLossFn = Callable[[pa.RecordBatch, np.ndarray], LossTerms]


def fit_ratings(
    df: DataFrame, loss_fn: BatchLossFn, num_models: int, tolerance: float = 1e-8
) -> np.ndarray:
    """Return the ratings that minimize the loss over ``df`` plus half their squared L2 norm."""
    ratings = np.zeros(num_models)
    if not num_models:
        return ratings
    history = deque(maxlen=_HISTORY_SIZE)
    terms = _compute_regularized_terms(df, loss_fn, ratings)
    step = _compute_search_direction(terms, history)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < tolerance:
            return ratings + step
        trial_terms = _compute_regularized_terms(df, loss_fn, ratings + step)
        # The relative tolerance allows for floating-point error when summing many rows.
        if trial_terms.loss.sum() > terms.loss.sum() * (1 + 1e-11):
            step = step / 2
            continue
        history.append((step, trial_terms.gradient - terms.gradient))
        ratings, terms = ratings + step, trial_terms
        step = _compute_search_direction(terms, history)
    raise ArithmeticError(f"the ratings did not settle in {_MAX_ITERATIONS} passes")


def _compute_regularized_terms(
    df: DataFrame, loss_fn: BatchLossFn, ratings: np.ndarray
) -> LossTerms:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(LossTerms._fields), len(ratings)))
        for batch in batches:
            sums += loss_fn(batch, ratings)
        yield pa.record_batch(
            [np.arange(len(ratings)), *sums], names=["model_no", *LossTerms._fields]
        )

    schema = ", ".join(
        ["model_no long", *(f"{name} double" for name in LossTerms._fields)]
    )
    partial_sums_df = df.mapInArrow(reduce_partition, schema)
    totals_df = partial_sums_df.groupBy("model_no").agg(
        *[F.sum(name).alias(name) for name in LossTerms._fields]
    )
    totals = totals_df.toArrow().sort_by("model_no")
    loss, gradient, curvature, coupling = (
        totals[name].to_numpy() for name in LossTerms._fields
    )
    return LossTerms(loss + ratings**2 / 2, gradient + ratings, curvature + 1, coupling)


def _compute_search_direction(terms: LossTerms, history: deque) -> np.ndarray:
    direction, alphas = -terms.gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    # Solve (diag(curvature) - c c' / sum(c)) x = direction, where c is the coupling vector.
    coupling_ratio = terms.coupling / terms.curvature
    common_shift = (coupling_ratio @ direction) / (
        terms.coupling @ (1 - coupling_ratio)
    )
    direction = direction / terms.curvature + coupling_ratio * common_shift
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
