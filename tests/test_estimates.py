"""Tests that validate sketch-based estimates and clustering against exact results."""

from math import ceil, floor

import numpy as np
import pytest

from playloom.operators.clustering import assign_clusters
from playloom.queries import engagement, quality
from playloom.queries.shared_sql import (
    CLEAN_CTE,
    PAIRS_CTE,
    FEED_RECORDS_CTE,
    TOTALS_CTE,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.frames import make_df


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_log_summary_is_within_tolerance(spark, data_dir):
    sql = f"""WITH {CLEAN_CTE} SELECT count(*), count(DISTINCT user_id), count(DISTINCT game),
        (SELECT count(DISTINCT (user_id, game)) FROM used) FROM interactions"""
    ((expected_row_count, *distinct_counts),) = fetch_sql_rows(data_dir, sql)
    row_count, user_count, game_count, cell_count, sparsity = (
        quality.approx_log_summary(spark, data_dir).first()
    )
    assert row_count == expected_row_count and [
        user_count,
        game_count,
        cell_count,
    ] == pytest.approx(distinct_counts, rel=0.025)
    assert sparsity == (
        pytest.approx(100 * (1 - cell_count / (user_count * game_count)))
        if user_count
        else None
    )


def test_approx_game_reach_is_within_tolerance_and_deduplicates_users_across_sources(
    spark, data_dir
):
    sql = f"""WITH {CLEAN_CTE}, {FEED_RECORDS_CTE}
        SELECT game, count(DISTINCT user_id) FILTER (in_log), count(DISTINCT user_id) FILTER (NOT in_log),
            count(DISTINCT user_id)
        FROM (SELECT game, user_id, true AS in_log FROM used UNION ALL SELECT game, user_id, false FROM used_records)
        GROUP BY game"""
    expected = {
        game: pytest.approx(counts, rel=0.03)
        for game, *counts in fetch_sql_rows(data_dir, sql)
    }
    assert {
        game: counts
        for game, *counts in engagement.approx_game_reach(spark, data_dir).collect()
    } == expected


def test_approx_quantile_rank_error_is_within_half_percent(spark, data_dir):
    hours_by_game = dict(
        fetch_sql_rows(
            data_dir,
            f"WITH {PAIRS_CTE} SELECT game, list(hours ORDER BY hours) FROM pairs GROUP BY game",
        )
    )
    actual = engagement.approx_playtime_quantiles(spark, data_dir).collect()
    assert {row.game: row.players for row in actual} == {
        game: len(values) for game, values in hours_by_game.items()
    }
    for game, players, *quantiles in actual:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            allowed = hours_by_game[game][
                max(floor((probability - 0.005) * players) - 1, 0) : ceil(
                    (probability + 0.005) * players
                )
            ]
            assert np.isclose(allowed, value).any()


@pytest.mark.parametrize(
    "query, key, totals",
    [
        (engagement.game_clusters, "game", "game_totals"),
        (engagement.user_segments, "user_id", "user_totals"),
    ],
)
def test_four_clusters_explain_most_variance(spark, medium_dir, query, key, totals):
    actual = query(spark, medium_dir).collect()
    measures = (
        "coalesce(purchases, 0)::BIGINT, coalesce(instances, 0), greatest(hours, 0)"
    )
    expected = fetch_sql_rows(
        medium_dir, f"WITH {TOTALS_CTE} SELECT {key}, {measures} FROM {totals}"
    )
    assert_same_rows([row[:4] for row in actual], expected)

    points = np.log1p([row[1:4] for row in actual])
    labels = np.array([row.cluster_id for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (np.diff(centroids[:, 2]) > 0).all()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "hours, labels",
    [
        ([], []),
        ([5.0, 5.0, 1.0], [1, 1, 0]),
        ([100.3, 100.1, 100.2, 100.0], [3, 1, 2, 0]),
    ],
)
def test_assign_clusters_handles_few_or_close_points(spark, hours, labels):
    assert_same_rows(
        assign_clusters(make_df(spark, zip(hours), "hours double"), ["hours"]),
        zip(hours, labels),
    )
