"""Tests for operators on the user-game play graph, using adversarial graph structures."""

import random
from itertools import permutations, product
from math import sqrt

import pytest
from pyspark.sql import functions as F

from playloom.operators.co_play import find_co_played_games
from playloom.operators.dense_core import dense_core
from playloom.operators.popularity import recommend_popular_unowned
from playloom.operators.ratings import build_play_pairs, with_fold, with_split
from playloom.sources.tables import read_log
from tests.compare import assert_same_rows
from tests.frames import make_df, make_pairs


@pytest.mark.parametrize("games_per_block, users_per_task", [(4, 10), (7, 1000)])
def test_co_play_matches_brute_force_regardless_of_partitioning(
    spark, games_per_block, users_per_task
):
    rng = random.Random(2)
    # Skew both sides: user 0 plays every game, and every user plays the first game.
    players = {
        f"G{game}": {0, *rng.sample(range(60), 60 // (game + 1))} for game in range(25)
    } | {"Alone": {0}}
    pairs_df = make_pairs(
        spark, [(user, game, 1.0) for game, users in players.items() for user in users]
    )

    co_played = {game: [] for game in players}
    for game, other_game in permutations(players, 2):
        if (overlap := len(players[game] & players[other_game])) >= 2:
            co_played[game].append(
                (
                    other_game,
                    overlap,
                    overlap / sqrt(len(players[game]) * len(players[other_game])),
                )
            )
    expected = [
        (game, rank, *candidate)
        for game, candidates in co_played.items()
        for rank, candidate in enumerate(
            sorted(candidates, key=lambda x: (-round(x[2], 9), x[0]))[:5], start=1
        )
    ]
    assert_same_rows(
        find_co_played_games(
            pairs_df, games_per_block=games_per_block, users_per_task=users_per_task
        ),
        expected,
    )


def test_dense_core_prunes_entire_chain_and_keeps_core(spark):
    core = list(product([100, 101], ["G0", "Other"]))
    chain = [(user, f"G{user + offset}") for user in range(6) for offset in (0, 1)]
    result_df = dense_core(
        make_pairs(spark, [(*pair, 1.0) for pair in core + chain]),
        min_games=2,
        min_users=2,
    )
    assert_same_rows(result_df, [(*pair, 1.0, 2, 2) for pair in core])


def test_recommends_popular_unowned_games_for_any_library_size(spark):
    ranked_games = [f"G{position:03d}" for position in range(400)]
    libraries = {
        1: set(ranked_games),
        2: set(ranked_games) - {"G063", "G064", "G399"},
        3: set(ranked_games[:256]),
        4: set(ranked_games[64:320]),
        5: {"Never played"},
        6: set(ranked_games[:254] + ranked_games[258:390]),
    }
    owned_df = make_df(
        spark,
        [(user, game) for user in libraries for game in libraries[user]],
        "user_id bigint, game string",
    )
    popularity_df = make_df(
        spark, [(game, 9) for game in ranked_games], "game string, players bigint"
    )
    expected = [
        (user, rank, game, 9)
        for user, library in libraries.items()
        for rank, game in enumerate(sorted(set(ranked_games) - library)[:5], start=1)
    ]
    duplicates_df = make_df(spark, [(2, "G000")] * 5000, "user_id bigint, game string")
    assert_same_rows(
        recommend_popular_unowned(owned_df.union(duplicates_df), popularity_df),
        expected,
    )


def test_split_and_fold_are_stable_under_filtering_and_repartitioning(spark, small_dir):
    def assign_split_and_fold(df):
        return with_fold(with_split(df), 5).select(
            "user_id", "game", "split", "fold", "hours"
        )

    pairs_df = build_play_pairs(read_log(spark, small_dir))
    is_long_play = F.col("hours") > 3.33
    expected = [
        row for row in assign_split_and_fold(pairs_df).collect() if row.hours > 3.33
    ]
    assert_same_rows(
        assign_split_and_fold(pairs_df.filter(is_long_play).repartition(5)), expected
    )
