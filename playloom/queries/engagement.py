"""Engagement queries covering purchase and play activity by game and by user."""

from pyspark.sql import DataFrame, SparkSession

from playloom.functions.log import USER_GAME_KEY
from playloom.operators import clustering, engagement, sketches
from playloom.operators.cleaning import matrix_cells
from playloom.operators.ratings import build_play_pairs
from playloom.plans import reports
from playloom.queries.shared_sql import CLEAN_CTE, TOTALS_CTE
from playloom.sources.store import Store
from playloom.sources.tables import read_feed, read_log


def user_game_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of the user-game matrix, with their purchases and hours."""
    return matrix_cells(read_log(spark, data_dir))


USER_GAME_MATRIX_SQL = f"""
WITH {CLEAN_CTE}
SELECT user_id, game, coalesce(purchases, 0) AS purchases, p.game IS NOT NULL AS played, hours
FROM bought FULL JOIN played AS p USING (user_id, game)"""


def game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of eleven purchase and play metrics per game."""
    return reports.publish_game_metrics(
        user_game_matrix(spark, data_dir), Store.scratch(spark)
    )


GAME_METRICS_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM (SELECT game, sum(purchases)::DOUBLE AS total_purchase FROM bought GROUP BY ALL)
FULL JOIN (
    SELECT game, count(*) AS total_play_instance, sum(hours) AS total_play_hours, avg(hours) AS avg_playtime_per_user,
        max(hours) AS max_playtime_per_user, min(hours) AS min_playtime_per_user
    FROM played GROUP BY ALL
) USING (game)
FULL JOIN (SELECT game, count(*) AS purchased_once_by_users FROM bought WHERE purchases = 1 GROUP BY ALL) USING (game)
FULL JOIN (SELECT game, count(*) AS purchased_twice_by_users FROM bought WHERE purchases = 2 GROUP BY ALL) USING (game)
FULL JOIN (
    SELECT game, count(*) AS purchase_not_played FROM bought ANTI JOIN played USING (user_id, game) GROUP BY ALL
) USING (game)
FULL JOIN (
    SELECT game, count(*) AS purchased_and_played FROM bought JOIN played USING (user_id, game) GROUP BY ALL
) USING (game)
FULL JOIN (
    SELECT game, count(*) AS played_not_purchased FROM played ANTI JOIN bought USING (user_id, game) GROUP BY ALL
) USING (game)"""


def unplayed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games each user purchased but never played, with the number of such users per game."""
    return engagement.unplayed_purchases(user_game_matrix(spark, data_dir))


UNPLAYED_PURCHASES_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, count(*) OVER (PARTITION BY game) AS purchase_not_played FROM bought ANTI JOIN played USING (user_id, game)"""


def plays_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games each user played without purchasing, e.g. through trials or shared accounts."""
    return engagement.plays_without_purchase(user_game_matrix(spark, data_dir))


PLAYS_WITHOUT_PURCHASE_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, count(*) OVER (PARTITION BY game) AS played_not_purchased
FROM played ANTI JOIN bought USING (user_id, game)"""


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's library size, activity bin, purchases, games played and hours."""
    return engagement.user_metrics(user_game_matrix(spark, data_dir))


USER_METRICS_SQL = f"""
WITH {TOTALS_CTE}
SELECT user_id, games AS num_games_interacted, games // 5 * 5 AS binned_games, purchases AS user_total_purchases,
    instances AS user_play_instances, hours AS user_total_play_hours
FROM user_totals"""


def user_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of users per five-game bin, showing the long tail of activity."""
    user_count = engagement.distinct_count(read_log(spark, data_dir), "user_id")
    return engagement.user_bins(user_metrics(spark, data_dir), user_count)


USER_BIN_SUMMARY_SQL = f"""
WITH {TOTALS_CTE}
SELECT games // 5 * 5 AS binned_games, count(*) AS user_count,
    100 * count(*) / (SELECT count(DISTINCT user_id) FROM interactions) AS percentage
FROM user_totals GROUP BY binned_games"""


def power_user_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of purchases and play hours by buyer percentile, starting with the top buyers."""
    return engagement.buyer_concentration(read_log(spark, data_dir))


POWER_USER_CONCENTRATION_SQL = f"""
WITH {TOTALS_CTE},
ranked AS (
    SELECT *, 100 * (row_number() OVER (ORDER BY purchases DESC NULLS LAST, user_id) - 1) // count(*) OVER () AS below
    FROM user_totals
),
percentiles AS (
    SELECT (below + 1)::INTEGER AS percentile, count(*) AS users, coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(hours), 0) AS hours
    FROM ranked GROUP BY ALL
)
SELECT *,
    100 * sum(purchases) OVER (ORDER BY percentile) / nullif(sum(purchases) OVER (), 0) AS cumulative_purchase_pct,
    100 * sum(hours) OVER (ORDER BY percentile) / nullif(sum(hours) OVER (), 0) AS cumulative_hours_pct
FROM percentiles"""


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the engagement report tables and return the summary metrics, including sparsity."""
    return reports.publish_engagement_report(
        read_log(spark, data_dir), Store.scratch(spark)
    )


ENGAGEMENT_REPORT_SQL = f"""
WITH {TOTALS_CTE},
sizes AS (
    SELECT count(DISTINCT user_id) AS users, count(DISTINCT game) AS games,
        (SELECT count(DISTINCT (user_id, game)) FROM used) AS cells
    FROM interactions
)
SELECT 'total_purchases' AS metric, count(*)::DOUBLE AS result FROM used WHERE action = 'purchase'
UNION ALL SELECT 'total_play_hours', sum(hours) FROM played
UNION ALL SELECT 'actual_interactions', cells FROM sizes
UNION ALL SELECT 'avg_games_per_user', avg(games) FROM user_totals
UNION ALL SELECT 'max_games_per_user', max(games) FROM user_totals
UNION ALL SELECT 'min_games_per_user', min(games) FROM user_totals
UNION ALL SELECT 'unique_users', users FROM sizes
UNION ALL SELECT 'unique_games', games FROM sizes
UNION ALL SELECT 'sparsity_pct', 100 * (1 - cells / nullif(users * games, 0)) FROM sizes"""


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sparsity of the user-game matrix without the cost of building the full report."""
    counts = (
        engagement.distinct_count(read_log(spark, data_dir), key)
        for key in USER_GAME_KEY
    )
    summary = engagement.headline_figures(user_metrics(spark, data_dir), *counts)
    return summary.select(
        "unique_users", "unique_games", "actual_interactions", "sparsity_pct"
    )


MATRIX_SPARSITY_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, 100 * (1 - actual_interactions / nullif(unique_users * unique_games, 0)) AS sparsity_pct FROM (
    SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT game) AS unique_games,
        (SELECT count(DISTINCT (user_id, game)) FROM used) AS actual_interactions
    FROM interactions
)"""


def game_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games into four clusters by engagement, to distinguish popular, niche and unplayed titles."""
    return clustering.cluster_games(user_game_matrix(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments, to distinguish one-time players, collectors and highly engaged players."""
    return clustering.segment_users(user_game_matrix(spark, data_dir))


def approx_game_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's distinct users in the log, in the feed and in both, using compact stored sketches."""
    sources = {"log": read_log(spark, data_dir), "feed": read_feed(spark, data_dir)}
    return reports.publish_reach(sources, Store.scratch(spark))


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each game's hours per player, as skew makes the mean misleading."""
    return sketches.compute_playtime_quantiles(
        build_play_pairs(read_log(spark, data_dir))
    )
