"""Tests that aggregations on a large log keep task size bounded and match a plain groupBy."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from playloom.functions.log import LOG_COLUMNS, USER_GAME_ACTION_KEY
from playloom.operators import cleaning, grouping, quality
from tests.compare import assert_same_rows
from tests.frames import make_log, count_shuffle_records

GROUPINGS = {
    "hours_played": cleaning.hours_played,
    "clean_log": cleaning.clean_log,
    "owned_games": cleaning.owned_games,
    "matrix_cells": cleaning.matrix_cells,
    "duplicates": partial(quality.duplicates, keys=USER_GAME_ACTION_KEY),
    "rows_per_pair": quality.rows_per_pair,
    "notable_rows": quality.notable_rows,
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 200)


def make_play_log(spark, user_ids: list[int]):
    return make_log(spark, [(user, "A", "play", 1.0) for user in user_ids])


@pytest.mark.parametrize("name", GROUPINGS)
def test_groups_per_partition_stay_below_limit(spark, no_broadcast, name):
    expected_df, result_df = (
        GROUPINGS[name](make_play_log(session, [*range(2400)] * 2))
        for session in (spark, no_broadcast)
    )
    partition_sizes = result_df.select(F.spark_partition_id()).toPandas().value_counts()
    assert partition_sizes.sum() == 2400 and partition_sizes.max() < 200
    assert_same_rows(result_df, expected_df)


def test_hot_key_is_pre_aggregated_before_shuffle(no_broadcast):
    clean_df = cleaning.clean_log(
        make_play_log(no_broadcast, [*range(100)] + [100] * 4900)
    )
    assert count_shuffle_records(clean_df) < 200
    assert_same_rows(
        clean_df,
        [(user, "A", "play", 4900.0 if user == 100 else 1.0) for user in range(101)],
    )


def test_nulls_zeros_and_nans_each_form_one_group(no_broadcast):
    values = [None, None, 0.0, -0.0, float("nan"), -float("nan")]
    log_df = make_log(
        no_broadcast,
        [(user, None, "play", value) for user in [None] * 30 + [1] for value in values],
    )
    expected = [
        (user, None, "play", value, count)
        for user, count in [(None, 60), (1, 2)]
        for value in values[::2]
    ]
    assert_same_rows(grouping.aggregate(log_df, LOG_COLUMNS, F.count("*")), expected)


def test_rows_per_pair_is_partitioned_by_user(no_broadcast):
    rows = [
        (user, str(game), "play", 1.0)
        for user in [*range(100), *[None] * 50]
        for game in range(10)
    ]
    pair_counts_df = quality.rows_per_pair(make_log(no_broadcast, rows))
    assert (
        len(set(pair_counts_df.select("user_id", F.spark_partition_id()).collect()))
        == 101
    )
    expected_counts = {**dict.fromkeys(range(100), 1), None: 50}
    assert_same_rows(
        pair_counts_df,
        [
            (user, str(game), n, 0, n)
            for user, n in expected_counts.items()
            for game in range(10)
        ],
    )
