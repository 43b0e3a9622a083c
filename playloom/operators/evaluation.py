"""Predict ratings with latent-factor models and compute error metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.functions.stats import (
    floor_to_band,
    mean_absolute,
    percent,
    root_mean_square,
    total,
)
from playloom.functions.vectors import dot, explode_run_ids
from playloom.operators.charts import density_grid, histogram
from playloom.operators.factors import FactorModels, Vectors
from playloom.operators.joins import Lookup, join_lookup, join_lookups
from playloom.operators.ratings import is_active, count_pairs, with_game_count
from playloom.operators.reshape import unpivot_metrics
from playloom.runtime.estimates import get_broadcast_threshold
from playloom.runtime.scratch import materialise

# Residuals within this tolerance count as a tie.
_WIN_MARGIN = 1e-9
# Approximate broadcast overhead per vector: run id, title and row header.
_ROW_OVERHEAD_BYTES = 128


def predict(pairs: DataFrame, models: FactorModels) -> DataFrame:
    """Return each run's `prediction` and absolute `residual`, dropping pairs with an unknown user or game."""
    return _score_pairs(pairs, models, "inner", "inner").select(
        "run_id", *pairs.columns, "prediction", "residual"
    )


def predict_all(pairs: DataFrame, models: FactorModels) -> DataFrame:
    """Like `predict`, but keep every pair for every run. Cold-start pairs get a null prediction."""
    run_pairs = pairs.select(explode_run_ids(models.run_ids), "*")
    return _score_pairs(run_pairs, models, "left", "left").select(
        *run_pairs.columns, "prediction", "residual"
    )


def error_summary(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Summarise coverage and error for `predict_all` rows. `zero_rmse` is the baseline of always predicting 0."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("pairs"),
        F.count("prediction").alias("predictions"),
        percent(F.count("prediction"), F.count("*")).alias("coverage_pct"),
        *_error_metrics(),
        root_mean_square(
            F.when(F.col("prediction").isNotNull(), F.col("rating"))
        ).alias("zero_rmse"),
    )


def model_errors(pairs: DataFrame, models: FactorModels) -> DataFrame:
    """Compute error and coverage per run, with unscored pairs broken down by unknown user or unknown game."""
    known_user_pairs = _score_pairs(pairs, models, "inner", "left")
    metrics = known_user_pairs.groupBy("run_id").agg(
        F.count("*").alias("known_user_pairs"),
        F.count("prediction").alias("predictions"),
        *_error_metrics(),
    )
    pair_counts = pairs.agg(F.count("*").alias("pairs")).select(
        explode_run_ids(models.run_ids), "pairs"
    )
    return (
        pair_counts.join(metrics, "run_id", "left")
        .fillna(0, ["known_user_pairs", "predictions"])
        .select(
            "run_id",
            "pairs",
            "predictions",
            (F.col("pairs") - F.col("known_user_pairs")).alias("unknown_user_pairs"),
            (F.col("known_user_pairs") - F.col("predictions")).alias(
                "unknown_game_pairs"
            ),
            percent(F.col("predictions"), F.col("pairs")).alias("coverage_pct"),
            "rmse",
            "mae",
        )
    )


def user_errors(predictions: DataFrame) -> DataFrame:
    """Compute the number of `predictions` and the `user_rmse` per run and user."""
    scored_df = predictions.filter(F.col("prediction").isNotNull())
    return scored_df.groupBy("run_id", "user_id").agg(
        F.count("*").alias("predictions"),
        root_mean_square(F.col("residual")).alias("user_rmse"),
    )


def user_error_histogram(user_stats: DataFrame) -> DataFrame:
    """Build a histogram of per-user RMSE for each run from `user_errors` rows."""
    return histogram(user_stats, ["run_id"], "user_rmse").withColumnRenamed(
        "points", "users"
    )


def actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    """Build a 2D histogram of actual versus predicted ratings for each run."""
    return density_grid(
        predictions.filter(F.col("prediction").isNotNull()),
        ["run_id"],
        "rating",
        "prediction",
    )


def game_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per run and game, including the game's share of the run's total squared error."""
    residual = F.col("residual")
    game_stats = materialise(
        predictions.groupBy("run_id", "game").agg(
            F.count("*").alias("predictions"),
            root_mean_square(residual).alias("game_rmse"),
            F.avg(F.col("rating") - F.col("prediction")).alias("mean_error"),
            F.max(residual).alias("max_residual"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    run_totals = game_stats.groupBy("run_id").agg(F.sum("squares").alias("run_squares"))
    share = percent(F.col("squares"), F.col("run_squares"))
    return (
        join_lookup(game_stats, run_totals, "run_id")
        .withColumn("error_share_pct", share)
        .drop("squares", "run_squares")
    )


def errors_by_activity(pairs: DataFrame, models: FactorModels) -> DataFrame:
    """Compute coverage and error per run, with users binned by number of games played."""
    user_counts = count_pairs(pairs, "user_id").withColumn(
        "binned_games", floor_to_band(F.col("pairs"))
    )
    bins = user_counts.groupBy("binned_games").agg(
        F.count("*").alias("users"), F.sum("pairs").alias("pairs")
    )
    metrics = (
        predict(join_lookup(pairs, user_counts.drop("pairs"), "user_id"), models)
        .groupBy("run_id", "binned_games")
        .agg(F.count("*").alias("predictions"), *_error_metrics())
    )
    run_bins = bins.select(explode_run_ids(models.run_ids), "*")
    return run_bins.join(metrics, ["run_id", "binned_games"], "left").fillna(
        0, ["predictions"]
    )


def compare_runs_on_common_pairs(
    pairs: DataFrame, full_models: FactorModels, filtered_models: FactorModels
) -> DataFrame:
    """Compare each all-player run with each active-player run on the pairs that both can score.

    Both runs' vectors are joined to each pair in one pass, which avoids a shuffle to join their predictions.
    """
    user_lookups, game_lookups, residuals = [], [], {}
    for population, models in [("full", full_models), ("filtered", filtered_models)]:
        run_col = f"{population}_run_id"
        user_col = f"_{population}_user"
        game_col = f"_{population}_game"
        user_lookups.append(
            Lookup(
                models.users.rows.withColumnsRenamed(
                    {"run_id": run_col, "features": user_col}
                ),
                "user_id",
            )
        )
        game_lookups.append(_game_lookup(models.games, run_col, game_col))
        residuals[population] = F.abs(
            F.col("rating") - dot(user_col, game_col, models.games.width)
        )
    return (
        join_lookups(
            pairs.select(*USER_GAME_KEY, "rating"), *user_lookups, *game_lookups
        )
        .withColumns(residuals)
        .groupBy("full_run_id", "filtered_run_id")
        .agg(
            F.count("*").alias("shared_pairs"),
            root_mean_square(F.col("full")).alias("full_rmse"),
            root_mean_square(F.col("filtered")).alias("filtered_rmse"),
            mean_absolute(F.col("full")).alias("full_mae"),
            mean_absolute(F.col("filtered")).alias("filtered_mae"),
            F.count_if(F.col("full") - F.col("filtered") > _WIN_MARGIN).alias(
                "filtered_wins"
            ),
        )
    )


def compare_test_metrics(test_predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Compare error and test-set size, with one row per metric and one column per named `predict_all` result."""
    comparison_df = None
    for name, predictions in test_predictions.items():
        metrics = predictions.agg(
            *_error_metrics(),
            F.count("*").alias("test_rows"),
            F.count_distinct("user_id").alias("test_users"),
            F.count_distinct("game").alias("test_games"),
        )
        unpivoted_df = unpivot_metrics(metrics, "metric", "double").withColumnRenamed(
            "result", name
        )
        comparison_df = (
            unpivoted_df
            if comparison_df is None
            else comparison_df.join(unpivoted_df, "metric")
        )
    return comparison_df


def game_mean_baseline(pairs: DataFrame) -> DataFrame:
    """Evaluate a leave-one-out game-mean baseline for all players and for active players."""
    populations = {"full": F.lit(True), "filtered": is_active()}
    ratings = with_game_count(pairs).select(
        *USER_GAME_KEY,
        *(
            F.when(condition, F.col("rating")).alias(name)
            for name, condition in populations.items()
        ),
    )
    game_totals = ratings.groupBy("game").agg(
        *(total(name).alias(f"{name}_sum") for name in populations),
        *(F.count(name).alias(f"{name}_count") for name in populations),
    )

    def build_metrics(name: str) -> Column:
        rating = F.col(name)
        error = rating - F.try_divide(
            F.col(f"{name}_sum") - rating, F.col(f"{name}_count") - 1
        )
        return F.struct(
            F.lit(name).alias("population"),
            F.count(rating).alias("pairs"),
            F.count(error).alias("predictions"),
            root_mean_square(error).alias("rmse"),
            mean_absolute(error).alias("mae"),
        )

    metrics = join_lookup(ratings, game_totals, "game").agg(
        F.array(*map(build_metrics, populations)).alias("populations")
    )
    return metrics.select(F.inline("populations"))


def _score_pairs(
    pairs: DataFrame, models: FactorModels, user_join_type: str, game_join_type: str
) -> DataFrame:
    """Score each pair with its own run if it has a run_id, otherwise with every run that has the user's vector."""
    user_vectors = models.users.rows
    join_keys = [name for name in ("run_id", "user_id") if name in pairs.columns]
    if "run_id" in join_keys and len(models.run_ids) == 1:
        # Joining on user_id alone avoids shuffling pairs that are already bucketed by user.
        user_vectors = models.users.of_runs(models.run_ids).rows.drop("run_id")
        join_keys = ["user_id"]
    user_lookup = Lookup(
        user_vectors.withColumnRenamed("features", "_user"), join_keys, user_join_type
    )
    game_lookup = _game_lookup(models.games, "run_id", "_game", game_join_type)
    return (
        join_lookups(pairs, user_lookup, game_lookup)
        .withColumn("prediction", dot("_user", "_game", models.games.width))
        .withColumn("residual", F.abs(F.col("rating") - F.col("prediction")))
    )


def _game_lookup(
    games: Vectors, run_col: str, features_col: str, how: str = "inner"
) -> Lookup:
    """Build a lookup that broadcasts popular games, since shuffling pairs by game also shuffles their user vectors."""
    bytes_per_game = max(len(games.counts), 1) * (4 * games.width + _ROW_OVERHEAD_BYTES)
    max_broadcast_keys = int(
        get_broadcast_threshold(games.rows.sparkSession) / bytes_per_game
    )
    return Lookup(
        games.rows.withColumnsRenamed({"run_id": run_col, "features": features_col}),
        [run_col, "game"],
        how,
        max_broadcast_keys,
    )


def _error_metrics() -> list[Column]:
    return [
        root_mean_square(F.col("residual")).alias("rmse"),
        mean_absolute(F.col("residual")).alias("mae"),
    ]
