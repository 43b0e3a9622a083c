"""Evaluation queries for saved models against the current interaction log."""

from pyspark.sql import DataFrame, SparkSession

from playloom.operators import evaluation, runs
from playloom.operators.ranking import compute_ranking_metrics
from playloom.plans import serving
from playloom.queries.ratings import materialise_pairs
from playloom.queries.shared_sql import (
    PAIRS_CTE,
    SAVED_RUNS_CTE,
    SCORE_EXPR,
    TOP_FIVE_CTE,
    build_bin_sql,
)
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store
from playloom.sources.tables import read_models, read_runs

_PREDICTIONS_CTE = f"""{PAIRS_CTE}, {SAVED_RUNS_CTE},
asked AS (
    SELECT run_id, pairs.*, u.features IS NOT NULL AS user_known, {SCORE_EXPR} AS prediction,
        abs(rating - {SCORE_EXPR}) AS residual
    FROM (saved CROSS JOIN pairs)
    LEFT JOIN user_factors AS u USING (run_id, user_id) LEFT JOIN game_factors AS g USING (run_id, game)
),
predicted AS (SELECT * FROM asked WHERE prediction IS NOT NULL)"""


def rank_tracked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by RMSE and show which still have a saved model."""
    return runs.build_leaderboard(
        read_runs(spark, data_dir), read_models(spark, data_dir)
    )


RANK_TRACKED_RUNS_SQL = """
SELECT experiment,
    row_number() OVER (PARTITION BY experiment ORDER BY rmse, factor_rank, reg_param, run_id)::INTEGER AS place,
    run_id, factor_rank, reg_param, rmse,
    (SELECT count(*) FROM user_factors WHERE run_id = runs.run_id) AS saved_users,
    (SELECT count(*) FROM game_factors WHERE run_id = runs.run_id) AS saved_games
FROM model_runs AS runs WHERE isfinite(rmse)"""


def saved_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and absolute error for every played user-game pair that a saved model can score."""
    return serving.publish_residuals(
        materialise_pairs(spark, data_dir),
        read_models(spark, data_dir),
        Store.scratch(spark),
    )


SAVED_MODEL_RESIDUALS_SQL = f"""
WITH {_PREDICTIONS_CTE} SELECT run_id, user_id, game, rating, prediction, residual FROM predicted"""


def saved_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, coverage and cold-start pair counts for each saved model."""
    return evaluation.model_errors(
        materialise_pairs(spark, data_dir), read_models(spark, data_dir)
    )


SAVED_MODEL_ERRORS_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, count(game) AS pairs, count(prediction) AS predictions,
    count(*) FILTER (NOT user_known) AS unknown_user_pairs,
    count(*) FILTER (user_known AND prediction IS NULL) AS unknown_game_pairs,
    100 * count(prediction) / nullif(count(game), 0) AS coverage_pct,
    sqrt(avg(residual ** 2)) AS rmse, avg(residual) AS mae
FROM saved LEFT JOIN asked USING (run_id) GROUP BY run_id"""


def saved_model_user_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user RMSE for each saved model to identify users with poor predictions."""
    pairs = materialise_pairs(spark, data_dir)
    models = read_models(spark, data_dir)
    return serving.publish_user_errors(pairs, models, Store.scratch(spark))


SAVED_MODEL_USER_RMSE_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, user_id, count(*) AS predictions, sqrt(avg(residual ** 2)) AS user_rmse FROM predicted GROUP BY ALL"""


def saved_model_user_rmse_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of per-user RMSE for each saved model."""
    return evaluation.user_error_histogram(
        materialise(evaluation.user_errors(_compute_predictions(spark, data_dir)))
    )


SAVED_MODEL_USER_RMSE_HISTOGRAM_SQL = f"""
WITH errors AS ({SAVED_MODEL_USER_RMSE_SQL}),
bins AS (
    SELECT run_id, unnest(range(30))::INTEGER AS bin, min(user_rmse) AS low, max(user_rmse) AS high
    FROM errors GROUP BY run_id
)
SELECT run_id, bin, low + bin * (high - low) / 30 AS bin_start, low + (bin + 1) * (high - low) / 30 AS bin_end,
    count(user_id) AS users
FROM bins LEFT JOIN (SELECT *, {build_bin_sql("user_rmse", "run_id")} AS bin FROM errors) USING (run_id, bin) GROUP BY ALL"""


def saved_model_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual and predicted ratings into a 30 by 30 grid for each saved model."""
    return evaluation.actual_vs_predicted(
        materialise(_compute_predictions(spark, data_dir))
    )


SAVED_MODEL_ACTUAL_VS_PREDICTED_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, rating_bin, prediction_bin, count(*) AS points, avg(rating) AS mean_rating,
    avg(prediction) AS mean_prediction
FROM (
    SELECT *, {build_bin_sql("rating", "run_id")} AS rating_bin, {build_bin_sql("prediction", "run_id")} AS prediction_bin
    FROM predicted
) GROUP BY ALL"""


def saved_model_game_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's error metrics and share of total squared error for each saved model."""
    return evaluation.game_errors(_compute_predictions(spark, data_dir))


SAVED_MODEL_GAME_ERRORS_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, game, count(*) AS predictions, sqrt(avg(residual ** 2)) AS game_rmse,
    avg(rating - prediction) AS mean_error, max(residual) AS max_residual,
    100 * sum(residual ** 2) / nullif(sum(sum(residual ** 2)) OVER (PARTITION BY run_id), 0) AS error_share_pct
FROM predicted GROUP BY run_id, game"""


def saved_model_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's coverage and error, with users binned by number of games played."""
    return evaluation.errors_by_activity(
        materialise_pairs(spark, data_dir), read_models(spark, data_dir)
    )


SAVED_MODEL_ERROR_BY_ACTIVITY_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT run_id, game_count // 5 * 5 AS binned_games, count(DISTINCT user_id) AS users, count(*) AS pairs,
    count(prediction) AS predictions, sqrt(avg(residual ** 2)) AS rmse, avg(residual) AS mae
FROM asked GROUP BY ALL"""


def saved_models_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved full (all-player) and filtered (active-player) models on the pairs that both can score."""
    tracked_runs = read_runs(spark, data_dir)
    models = read_models(spark, data_dir)
    full, filtered = (
        models.of_runs(runs.get_reg_params(tracked_runs, name, models))
        for name in (runs.FULL, runs.FILTERED)
    )
    return evaluation.compare_runs_on_common_pairs(
        materialise_pairs(spark, data_dir), full, filtered
    )


SAVED_MODELS_HEAD_TO_HEAD_SQL = f"""
WITH {_PREDICTIONS_CTE}, labelled AS (SELECT * FROM predicted JOIN model_runs USING (run_id))
SELECT a.run_id AS full_run_id, b.run_id AS filtered_run_id, count(*) AS shared_pairs,
    sqrt(avg(a.residual ** 2)) AS full_rmse, sqrt(avg(b.residual ** 2)) AS filtered_rmse,
    avg(a.residual) AS full_mae, avg(b.residual) AS filtered_mae,
    count(*) FILTER (a.residual - b.residual > 1e-9) AS filtered_wins
FROM labelled AS a JOIN labelled AS b USING (user_id, game)
WHERE a.experiment = 'full' AND b.experiment = 'filtered' GROUP BY ALL"""


def saved_model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-five ranking metrics for each saved model, using played games as ground truth."""
    return compute_ranking_metrics(
        materialise_pairs(spark, data_dir), read_models(spark, data_dir)
    )


SAVED_MODEL_RANKING_QUALITY_SQL = f"""
WITH {PAIRS_CTE}, {TOP_FIVE_CTE},
judged AS (
    SELECT run_id, user_id, libraries.game_count, count(hours) AS hits,
        coalesce(sum(1 / log2(place + 1)) FILTER (hours IS NOT NULL), 0) AS gain
    FROM top_five JOIN (SELECT DISTINCT user_id, game_count FROM pairs) AS libraries USING (user_id)
    LEFT JOIN pairs USING (user_id, game) GROUP BY ALL
)
SELECT run_id, count(*) AS users, avg(least(hits, 1)) AS hit_rate, avg(hits / 5) AS precision_at_5,
    avg(hits / game_count) AS recall_at_5,
    avg(gain / list_sum([1 / log2(slot + 2) FOR slot IN range(least(5, game_count))])) AS ndcg_at_5
FROM judged GROUP BY run_id"""


def _compute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.predict(
        materialise_pairs(spark, data_dir).drop("hours"), read_models(spark, data_dir)
    )
