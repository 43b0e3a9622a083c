"""Tests for model error metrics, using a dataset small enough to verify by hand."""

from math import expm1, sqrt

import pytest

from playloom.operators import evaluation
from playloom.operators.factors import FactorModels
from tests.compare import assert_same_rows
from tests.frames import make_pairs, make_vectors

# The model predicts 1, 2 and 0.5 for the first three ratings. Game C and user 3 are cold starts.
RATINGS = [(1, "A", 2), (1, "B", 5), (2, "A", 2.5), (2, "C", 1), (3, "A", 1)]


@pytest.fixture(scope="module")
def pairs(spark):
    return make_pairs(
        spark, [(user, game, expm1(rating)) for user, game, rating in RATINGS]
    )


@pytest.fixture(scope="module")
def model(spark) -> FactorModels:
    user_factors_df = make_vectors(
        spark, [("r", 1, [1.0, 0.0]), ("r", 2, [0.0, 1.0])], "user_id"
    )
    return FactorModels(
        user_factors_df,
        make_vectors(spark, [("r", "A", [1.0, 0.5]), ("r", "B", [2.0, 0.0])], "game"),
    )


def test_model_errors_counts_cold_starts_separately(pairs, model):
    assert_same_rows(
        evaluation.model_errors(pairs, model),
        [("r", 5, 3, 1, 1, 60.0, sqrt(14 / 3), 2.0)],
    )


def test_game_errors_reports_share_of_squared_error(pairs, model):
    assert_same_rows(
        evaluation.game_errors(evaluation.predict(pairs, model)),
        [
            ("r", "A", 2, sqrt(2.5), 1.5, 2.0, 500 / 14),
            ("r", "B", 1, 3.0, 3.0, 3.0, 900 / 14),
        ],
    )
