"""Model selection over tracked training runs, with columns run_id, experiment, factor_rank, reg_param and rmse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.stats import is_finite
from playloom.functions.vectors import lookup_by_run_id
from playloom.operators.factors import FactorModels

# Experiment names: trained on all players, or on active players only.
FULL = "full"
FILTERED = "filtered"


def filter_scored_runs(runs: DataFrame) -> DataFrame:
    """Keep runs with a finite RMSE, which excludes those that were stopped or diverged."""
    return runs.filter(is_finite(F.col("rmse")))


def rank_runs(runs: DataFrame) -> DataFrame:
    """Add `place`, each run's RMSE rank within its experiment. Ties go to the simpler model; unscored runs rank last."""
    window = Window.partitionBy("experiment").orderBy(
        F.asc_nulls_last("rmse"), "factor_rank", "reg_param", "run_id"
    )
    return runs.withColumn("place", F.row_number().over(window))


def get_best_runs(runs: DataFrame) -> dict[str, str]:
    """Return the id of each experiment's best run."""
    return dict(
        rank_runs(runs)
        .filter(F.col("place") == 1)
        .select("experiment", "run_id")
        .collect()
    )


def get_best_saved_runs(runs: DataFrame, models: FactorModels) -> dict[str, str]:
    """Return the id of each experiment's best scored run among those whose model can still be loaded."""
    return get_best_runs(
        filter_scored_runs(runs).filter(F.col("run_id").isin(models.run_ids))
    )


def get_reg_params(
    runs: DataFrame, experiment: str, models: FactorModels
) -> dict[str, float]:
    """Map run id to regularisation parameter for the experiment's runs that have game vectors."""
    saved_runs = runs.filter(
        (F.col("experiment") == experiment)
        & F.col("run_id").isin(list(models.games.counts))
    )
    return dict(saved_runs.select("run_id", "reg_param").collect())


def build_leaderboard(runs: DataFrame, models: FactorModels) -> DataFrame:
    """Rank the scored runs and add each run's saved user and game vector counts."""

    def get_saved_count(counts: dict[str, int]) -> Column:
        return F.coalesce(lookup_by_run_id(counts), F.lit(0))

    return rank_runs(filter_scored_runs(runs)).select(
        "experiment",
        "place",
        "run_id",
        "factor_rank",
        "reg_param",
        "rmse",
        get_saved_count(models.users.counts).alias("saved_users"),
        get_saved_count(models.games.counts).alias("saved_games"),
    )
