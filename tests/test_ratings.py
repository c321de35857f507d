from collections import Counter

import numpy as np
import pytest

from scoreloom.learning import ratings
from scoreloom.operators.matchups import head_to_head
from scoreloom.plans.rankings import HEAD_TO_HEAD_SQL
from scoreloom.sources.tables import read_table
from tests.support import assert_matches_sql, rows, run_sql, write_tables


def fit_dense_ratings(matchups: list[tuple]) -> dict:
    """Fit L2-regularized Bradley-Terry odds factors to (player, opponent, games, wins) tuples.

    Uses Newton's method with a dense Hessian to update all players jointly.
    """
    players = sorted({player for matchup in matchups for player in matchup[:2]})
    index = {player: i for i, player in enumerate(players)}
    a, b = (
        np.array([index[matchup[side]] for matchup in matchups], int) for side in (0, 1)
    )
    games, wins = (
        np.array([matchup[field] for matchup in matchups], float) for field in (2, 3)
    )
    rating = np.zeros(len(players))
    for _ in range(40):
        win_prob = 1 / (1 + np.exp(rating[b] - rating[a]))
        residual = games * win_prob - wins
        variance = games * win_prob * (1 - win_prob)
        gradient = rating.copy()
        hessian = np.eye(len(players))
        for player_idx, opponent_idx, sign in ((a, b, 1), (b, a, -1)):
            np.add.at(gradient, player_idx, sign * residual)
            np.add.at(hessian, (player_idx, player_idx), variance)
            np.add.at(hessian, (player_idx, opponent_idx), -variance)
        rating -= np.linalg.solve(hessian, gradient)
    return dict(zip(players, np.exp(rating)))


def assert_strengths(spark, data_dir: str) -> None:
    sql = f"SELECT model_a, model_b, shared_prompts, wins_a + ties / 2 FROM ({HEAD_TO_HEAD_SQL})"
    matchups = rows(run_sql(data_dir, sql))
    games = Counter()
    wins = Counter()
    for a, b, num_games, wins_a in matchups:
        games.update({a: num_games, b: num_games})
        wins.update({a: wins_a, b: num_games - wins_a})
    assert sorted(rows(ratings.pairwise_ratings(spark, data_dir))) == [
        (model, games[model], wins[model], pytest.approx(strength, rel=1e-6))
        for model, strength in fit_dense_ratings(matchups).items()
    ]


def assert_odds_factors(spark, data_dir: str) -> None:
    sql = """
        SELECT model, prompt_id::VARCHAR, count(*), count(*) FILTER (passed) FROM evals
        WHERE model IS NOT NULL AND prompt_id IS NOT NULL AND passed IS NOT NULL GROUP BY ALL
    """
    matchups = [
        (("model", m), ("prompt", p), n, k)
        for m, p, n, k in rows(run_sql(data_dir, sql))
    ]
    attempts, passes = Counter(), Counter()
    for model, prompt, count, passed in matchups:
        attempts.update({model: count, prompt: count})
        passes.update({model: passed, prompt: passed})
    assert sorted(rows(ratings.ability_and_difficulty(spark, data_dir))) == [
        (*player, attempts[player], passes[player], pytest.approx(factor, rel=1e-6))
        for player, factor in fit_dense_ratings(matchups).items()
    ]


@pytest.mark.parametrize("check", [assert_strengths, assert_odds_factors])
def test_ratings_converge_to_reference_solution(spark, data_dir, check):
    check(spark, data_dir)


@pytest.mark.parametrize("check", [assert_strengths, assert_odds_factors])
def test_ratings_handle_chains_disconnected_components_and_undefeated_models(
    spark, tmp_path, check
):
    chain_rows = [
        (f"rung {level + won}", 1000 * level + prompt, won)
        for level in range(5)
        for prompt in range(40 * level + 1)
        for won in (0, 1)
    ]
    disconnected_rows = [("x", -1, 1)] * 3000 + [("y", -1, 0), ("alone", -2, 0)]
    evals = [
        {"model": model, "prompt_id": prompt, "score": won, "passed": bool(won)}
        for model, prompt, won in chain_rows + disconnected_rows
    ]
    check(spark, write_tables(tmp_path, evals=evals))


def test_head_to_head_matches_sql_when_models_span_multiple_blocks(spark, odd_dir):
    pairs_df = head_to_head(read_table(spark, odd_dir, "evals"), models_per_block=2)
    assert_matches_sql(pairs_df, odd_dir, HEAD_TO_HEAD_SQL)
