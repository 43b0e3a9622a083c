"""Test that two models are compared in a single pass over their test pairs."""

from math import log1p

import pytest

from playloom.operators import evaluation
from playloom.operators.factors import FactorModels
from tests.compare import assert_same_rows
from tests.frames import make_pairs, count_shuffle_records, make_vectors


def test_compares_models_on_common_pairs_without_shuffling_predictions(no_broadcast):
    # The models fit under this broadcast threshold, but the 2000 pairs do not.
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    pairs_df = make_pairs(
        no_broadcast,
        [(user, str(game), 1.0) for user in range(50) for game in range(40)],
    )

    def make_model(
        run_id: str, n_users: int, n_games: int, score: float
    ) -> FactorModels:
        return FactorModels(
            make_vectors(
                no_broadcast,
                [(run_id, user, [1.0]) for user in range(n_users)],
                "user_id",
            ),
            make_vectors(
                no_broadcast,
                [(run_id, str(game), [score]) for game in range(n_games)],
                "game",
            ),
        )

    metrics_df = evaluation.compare_runs_on_common_pairs(
        pairs_df, make_model("a", 50, 30, 0.25), make_model("b", 20, 40, 0.5)
    )
    assert count_shuffle_records(metrics_df) < 100
    assert_same_rows(
        metrics_df, [("a", "b", 600, *[log1p(1) - 0.25, log1p(1) - 0.5] * 2, 600)]
    )
