"""Correlations between purchases, plays and hours, and the top users and games by each metric."""

from pyspark.sql import DataFrame, SparkSession

from playloom.operators.behaviour import (
    GAME_METRICS_SPEC,
    USER_METRICS_SPEC,
    correlations,
    scatter_density,
    top_k_by_measure,
)
from playloom.operators.cleaning import matrix_cells
from playloom.operators.engagement import game_metrics, user_metrics, user_totals
from playloom.queries.shared_sql import (
    TOTALS_CTE,
    build_bin_sql,
    correlation,
    build_top_ten_sql,
)
from playloom.runtime.scratch import materialise
from playloom.sources.tables import read_log


def game_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between purchases, players and hours across games."""
    return correlations(
        game_metrics(matrix_cells(read_log(spark, data_dir))), GAME_METRICS_SPEC
    )


GAME_CORRELATIONS_SQL = f"""
WITH {TOTALS_CTE}
{correlation("purchase_play_instance_corr", "game_totals", "purchases", "instances")}
UNION ALL {correlation("purchase_play_hours_corr", "game_totals", "purchases", "hours")}
UNION ALL {correlation("play_hours_instance_corr", "game_totals", "hours", "instances")}"""


def user_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between purchases, games played and hours across users."""
    return correlations(
        user_metrics(matrix_cells(read_log(spark, data_dir))), USER_METRICS_SPEC
    )


USER_CORRELATIONS_SQL = f"""
WITH {TOTALS_CTE}
{correlation("user_purchase_play_hours_corr", "user_totals", "purchases", "hours")}
UNION ALL {correlation("user_purchase_play_instances_corr", "user_totals", "purchases", "instances")}
UNION ALL {correlation("user_play_hours_vs_instances_corr", "user_totals", "hours", "instances")}"""


def engagement_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six game and user scatter plots as 2D histograms, which stay small regardless of input size."""
    cells = matrix_cells(read_log(spark, data_dir))
    # Materialise both sets of metrics as one table so that they share a single shuffle of the log.
    metrics = materialise(
        game_metrics(cells).unionByName(user_metrics(cells), allowMissingColumns=True)
    )
    return scatter_density(metrics, GAME_METRICS_SPEC).union(
        scatter_density(metrics, USER_METRICS_SPEC)
    )


ENGAGEMENT_SCATTER_DENSITY_SQL = f"""
WITH {TOTALS_CTE},
totals AS (
    SELECT 'game' AS subject, purchases, instances, hours FROM game_totals
    UNION ALL SELECT 'user', purchases, instances, hours FROM user_totals
),
points AS (
    SELECT subject, 'purchases_instances' AS chart, purchases AS x, instances AS y FROM totals
    UNION ALL SELECT subject, 'purchases_hours', purchases, hours FROM totals
    UNION ALL SELECT subject, 'instances_hours', instances, hours FROM totals
)
SELECT *, count(*) AS points FROM (
    SELECT subject, chart, {build_bin_sql("x", "subject, chart")} AS x_bin, {build_bin_sql("y", "subject, chart")} AS y_bin
    FROM points WHERE x + y IS NOT NULL
) GROUP BY ALL"""


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by purchases, by hours and by players."""
    return top_k_by_measure(
        game_metrics(matrix_cells(read_log(spark, data_dir))), GAME_METRICS_SPEC
    )


TOP_GAMES_SQL = f"""
WITH {TOTALS_CTE},
amounts AS (
    SELECT 'total_purchase' AS metric, game, purchases AS amount FROM game_totals
    UNION ALL SELECT 'total_play_hours', game, hours FROM game_totals
    UNION ALL SELECT 'total_play_instance', game, instances FROM game_totals
) {build_top_ten_sql("game")}"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by purchases and by hours, to distinguish collectors from highly engaged players."""
    return top_k_by_measure(user_totals(read_log(spark, data_dir)), USER_METRICS_SPEC)


TOP_USERS_SQL = f"""
WITH {TOTALS_CTE},
amounts AS (
    SELECT 'user_total_purchases' AS metric, user_id, purchases AS amount FROM user_totals
    UNION ALL SELECT 'user_total_play_hours', user_id, hours FROM user_totals
) {build_top_ten_sql("user_id")}"""
