"""Tests that fold-in and training minimise their stated loss function."""

from itertools import product

import numpy as np
import pytest
from playloom.operators.fold_in import VectorSolver
from playloom.queries.serving import fold_in_new_users
from playloom.queries.shared_sql import PAIRS_CTE
from playloom.runtime.scratch import materialise
from tests.compare import fetch_sql_rows
from tests.frames import make_pairs, count_shuffle_records, make_vectors


def loss(
    vector: np.ndarray,
    fixed_factors: np.ndarray,
    ratings: np.ndarray,
    reg_param: float,
    implicit: bool = True,
) -> float:
    """Compute the regularised ALS loss of one factor vector, term by term. `ratings` is 0 for unobserved pairs."""
    weights, targets = (
        (1 + ratings, ratings > 0) if implicit else (ratings > 0, ratings)
    )
    return (weights * (targets - fixed_factors @ vector) ** 2).sum() + reg_param * (
        ratings > 0
    ).sum() * vector @ vector


def brute_force_min_loss(
    fixed_factors: np.ndarray,
    ratings: np.ndarray,
    reg_param: float,
    implicit: bool = True,
) -> float:
    """Return the minimum `loss` over non-negative vectors by enumerating every subset of non-zero components."""
    weights, targets = (
        (1 + ratings, ratings > 0) if implicit else (ratings > 0, ratings)
    )
    penalty = reg_param * (ratings > 0).sum() * np.eye(fixed_factors.shape[1])
    masked_factors = [
        fixed_factors * mask for mask in product([0, 1], repeat=fixed_factors.shape[1])
    ]
    solutions = [
        np.linalg.solve(
            factors.T * weights @ factors + penalty, factors.T @ (weights * targets)
        )
        for factors in masked_factors
    ]
    return min(
        loss(np.maximum(vector, 0), fixed_factors, ratings, reg_param, implicit)
        for vector in solutions
    )


def test_fold_in_minimises_new_user_loss_for_every_full_experiment_run(spark, odd_dir):
    sql = f"""WITH {PAIRS_CTE}
        SELECT run_id, user_id, reg_param, list(features ORDER BY game), list(coalesce(rating, 0) ORDER BY game)
        FROM (model_runs JOIN game_factors USING (run_id) CROSS JOIN (SELECT DISTINCT user_id FROM pairs))
        ANTI JOIN user_factors USING (run_id, user_id) LEFT JOIN pairs USING (user_id, game)
        WHERE experiment = 'full' GROUP BY ALL HAVING count(rating) > 0"""
    problems = fetch_sql_rows(odd_dir, sql)
    actual = {
        (row.run_id, row.user_id): row
        for row in fold_in_new_users(spark, odd_dir).collect()
    }
    assert sorted(actual) == sorted(problem[:2] for problem in problems)
    for run_id, user_id, reg_param, game_factors, ratings in problems:
        row, game_factors, ratings = (
            actual[run_id, user_id],
            np.array(game_factors),
            np.array(ratings),
        )
        assert row.known_games == (ratings > 0).sum() and min(row.features) >= 0
        assert row.loss == pytest.approx(
            loss(np.array(row.features), game_factors, ratings, reg_param)
        )
        assert row.loss == pytest.approx(
            brute_force_min_loss(game_factors, ratings, reg_param)
        )


@pytest.mark.parametrize("implicit", [True, False])
def test_solver_minimises_loss_when_skewed_game_is_split_into_chunks(spark, implicit):
    rng = np.random.default_rng(0)
    user_factors = rng.integers(0, 8, (90, 3)) / 8
    hours_by_game = {"Hit": rng.random(90) * 50, "Niche": np.r_[3.0, 4.0, np.zeros(88)]}
    pairs_df = make_pairs(
        spark,
        [
            (user, game, value)
            for game in hours_by_game
            for user, value in enumerate(hours_by_game[game])
        ],
    )
    user_factors_df = make_vectors(
        spark,
        [("a", user, vector) for user, vector in enumerate(user_factors.tolist())],
        "user_id",
    )

    solutions = (
        VectorSolver(pairs_df, "game", piece_size=10)
        .solve(user_factors_df, {"a": 0.1}, implicit)
        .collect()
    )
    assert {row.game: row.pairs for row in solutions} == {"Hit": 90, "Niche": 2}
    for row in solutions:
        problem = (user_factors, np.log1p(hours_by_game[row.game]), 0.1, implicit)
        assert [row.loss, loss(np.array(row.features), *problem)] == pytest.approx(
            [brute_force_min_loss(*problem)] * 2
        )


def test_skewed_and_non_skewed_games_reuse_pair_shuffle(no_broadcast):
    # Simulate a large log: the list of skewed games fits under the broadcast threshold, but the user factors do not.
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    games_by_user = {
        user: ["Hit", *(f"{user % 10} {game}" for game in range(19))]
        for user in range(100)
    }
    pairs_df = materialise(
        make_pairs(
            no_broadcast,
            [
                (user, game, 1.0)
                for user in games_by_user
                for game in games_by_user[user]
            ],
        )
    )
    user_factors_df = make_vectors(
        no_broadcast, [("a", user, [1.0]) for user in games_by_user], "user_id"
    )
    sums_df = VectorSolver(pairs_df, "game", piece_size=50).sums(user_factors_df)
    # Each of the 2000 pairs is shuffled twice: once to join the user factors and once to aggregate by game.
    assert (
        count_shuffle_records(sums_df) < 2.5 * 2000
        and sum(row.pairs for row in sums_df.collect()) == 2000
    )
