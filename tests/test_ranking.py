"""Tests that finding newly played games shuffles the small holdout set, not the large training set."""

from playloom.operators import ranking
from playloom.operators.factors import FactorModels
from playloom.runtime.scratch import materialise
from playloom.sources.buckets import Buckets
from tests.frames import make_pairs, count_shuffle_records, make_vectors


def test_training_pairs_bucketed_by_user_are_not_shuffled(
    no_broadcast, tmp_path, monkeypatch
):
    buckets = Buckets(["user_id"], 8)
    train_dir = str(tmp_path / "trained")
    shuffle_counts = []
    train_df = make_pairs(
        no_broadcast,
        [
            (user, str(user % 2 + game), 1.0)
            for user in range(100)
            for game in range(20)
        ],
    )
    buckets.write(train_df, train_dir)
    holdout_df = make_pairs(
        no_broadcast,
        [
            (0, "20", 1.0),
            (0, "3", 1.0),
            (1, "3", 1.0),
            (2, "new", 1.0),
            (100, "3", 1.0),
        ],
    )
    model = FactorModels(
        make_vectors(
            no_broadcast, [("a", user, [1.0]) for user in range(100)], "user_id"
        ),
        make_vectors(
            no_broadcast, [("a", str(game), [1.0]) for game in range(21)], "game"
        ),
    )
    monkeypatch.setattr(
        ranking,
        "materialise",
        lambda df: shuffle_counts.append(count_shuffle_records(df)) or materialise(df),
    )
    hits_df = ranking.count_next_game_hits(
        buckets.read(no_broadcast, train_dir, train_df.schema), holdout_df, model
    )
    assert (
        list(map(tuple, hits_df.collect())) == [(0, 1, 1, ["20"], 1)]
        and sum(shuffle_counts) < 200
    )
