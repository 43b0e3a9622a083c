"""Tests that scoring shuffles as few pairs as possible when models are too large to broadcast."""

import pytest

from playloom.operators.evaluation import predict, predict_all
from playloom.operators.factors import FactorModels
from playloom.sources.buckets import Buckets
from tests.compare import assert_same_rows
from tests.frames import make_pairs, count_shuffle_records, make_vectors


@pytest.mark.parametrize("score", [predict, predict_all])
def test_only_long_tail_pairs_are_shuffled_by_game(no_broadcast, score):
    # The 50 user vectors fit under the broadcast threshold, but the 300 game vectors do not.
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    known_pairs = [(user, game) for user in range(50) for game in range(20)] + [
        (game % 50, game) for game in range(20, 300)
    ]
    cold_start_pairs = [
        (50, "0"),
        (50, "299"),
        (0, "unknown"),
        (0, None),
        *((user, "unknown hit") for user in range(50)),
    ]
    pairs_df = make_pairs(
        no_broadcast,
        [(user, str(game), 1.0) for user, game in known_pairs]
        + [(*pair, 1.0) for pair in cold_start_pairs],
    )
    model = FactorModels(
        make_vectors(
            no_broadcast, [("a", user, [float(user)]) for user in range(50)], "user_id"
        ),
        make_vectors(
            no_broadcast,
            [("a", str(game), [float(game)]) for game in range(300)],
            "game",
        ),
    )
    predictions_df = score(pairs_df, model).select(
        "run_id", "user_id", "game", "prediction"
    )
    unscored_rows = [
        ("a", *pair, None) for pair in cold_start_pairs if score is predict_all
    ]
    assert count_shuffle_records(predictions_df) < 2 * 300
    assert_same_rows(
        predictions_df,
        [("a", user, str(game), float(user * game)) for user, game in known_pairs]
        + unscored_rows,
    )


def test_scoring_does_not_shuffle_pairs_bucketed_by_user(no_broadcast, tmp_path):
    # The 10 game vectors fit under the broadcast threshold, but the 200 user vectors do not.
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    buckets = Buckets(["user_id"], 8)
    pairs_dir = str(tmp_path / "pairs")
    play_pairs = [(user, str(game)) for user in range(201) for game in range(10)]
    pairs_df = make_pairs(no_broadcast, [(*pair, 1.0) for pair in play_pairs])
    buckets.write(pairs_df, pairs_dir)
    user_rows = [("a", user, [float(user)]) for user in range(200)] + [
        ("without games", 200, [1.0])
    ]
    model = FactorModels(
        make_vectors(no_broadcast, user_rows, "user_id"),
        make_vectors(
            no_broadcast, [("a", str(game), [2.0]) for game in range(10)], "game"
        ),
    )
    predictions_df = predict_all(
        buckets.read(no_broadcast, pairs_dir, pairs_df.schema), model
    ).drop("hours", "rating", "residual")
    assert count_shuffle_records(predictions_df) == 200
    assert_same_rows(
        predictions_df,
        [
            ("a", user, game, 2.0 * user if user < 200 else None)
            for user, game in play_pairs
        ],
    )
