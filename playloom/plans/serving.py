"""Batch inference jobs that use saved models without retraining.

Results are materialised before sorting because a global sort reads its input twice, first to sample the range bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.functions.vectors import lookup_by_run_id
from playloom.operators.evaluation import predict, user_errors
from playloom.operators.factors import FactorModels
from playloom.operators.recommend import flatten_recommendations, recommend_nested
from playloom.operators.runs import get_best_saved_runs
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store


def serve_best_models(runs: DataFrame, models: FactorModels, store: Store) -> DataFrame:
    """Publish `recommendations` using each experiment's best run that still has a saved model."""
    experiment_by_run = {
        run_id: name for name, run_id in get_best_saved_runs(runs, models).items()
    }
    nested = materialise(recommend_nested(models.of_runs(experiment_by_run)))
    recommendations = flatten_recommendations(nested).select(
        lookup_by_run_id(experiment_by_run, "string").alias("experiment"),
        "user_id",
        "place",
        "run_id",
        "game",
        "predicted_rating",
    )
    return store.publish(
        "recommendations",
        recommendations.orderBy("experiment", "user_id", "place"),
        ["experiment"],
    )


def export_recommendations(models: FactorModels, store: Store) -> DataFrame:
    """Publish `nested_recommendations`, partitioned by run, with one record per user in each partition."""
    return store.publish("nested_recommendations", recommend_nested(models), ["run_id"])


def publish_residuals(
    pairs: DataFrame, models: FactorModels, store: Store
) -> DataFrame:
    """Publish `residuals`: all predictions for each run, sorted by residual in descending order."""
    predictions = materialise(predict(pairs.select(*USER_GAME_KEY, "rating"), models))
    return store.publish(
        "residuals",
        predictions.orderBy("run_id", F.desc("residual"), *USER_GAME_KEY),
        ["run_id"],
    )


def publish_user_errors(
    pairs: DataFrame, models: FactorModels, store: Store
) -> DataFrame:
    """Publish `user_errors`: per-user errors for each run, sorted by RMSE in descending order."""
    errors = materialise(user_errors(predict(pairs, models)))
    return store.publish(
        "user_errors",
        errors.orderBy("run_id", F.desc("user_rmse"), "user_id"),
        ["run_id"],
    )
