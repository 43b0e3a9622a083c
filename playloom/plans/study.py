"""Resumable end-to-end pipeline, from CSV exports to recommendations from both tuned models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.operators.als import AlsSettings
from playloom.operators.runs import FILTERED, FULL
from playloom.plans.experiments import publish_comparison
from playloom.plans.ingest import load_csv, publish_clean_log
from playloom.plans.recommender import apply_best_run
from playloom.plans.reports import publish_metrics, publish_quality_report
from playloom.plans.training import GRID, publish_ratings, tune
from playloom.runtime.parallel import run_concurrently
from playloom.sources.csv_files import list_files
from playloom.sources.store import Store, fingerprint


def run_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    grid: Sequence[AlsSettings] = GRID,
) -> DataFrame:
    """Load, validate, clean and summarise the log, then tune, compare and apply both recommenders.

    A rerun on unchanged input builds only the missing tables and runs. Adding or modifying a file triggers a full
    rebuild. Returns the recommendations from both experiments.
    """
    store = Store(spark, output_folder, fingerprint(list_files(spark, input_folder)))
    log = load_csv(input_folder, store).rows
    jobs = [
        partial(_recommend, grid=grid),
        publish_quality_report,
        publish_clean_log,
        publish_metrics,
    ]
    return run_concurrently(spark, (partial(job, log, store) for job in jobs))[0]


def _recommend(log: DataFrame, store: Store, grid: Sequence[AlsSettings]) -> DataFrame:
    ratings = publish_ratings(log, store)
    experiments = [ratings.split(FULL), ratings.split(FILTERED)]
    runs = tune(experiments, store, grid)

    # The best run depends on the hyperparameter grid, so reuse downstream outputs only for the same grid.
    grid_store = store.resuming(f"{store.source} {grid}")
    full, filtered = run_concurrently(
        store.spark,
        (
            partial(apply_best_run, experiment, runs, grid_store)
            for experiment in experiments
        ),
    )
    publish_comparison(full.test_predictions, filtered.test_predictions, grid_store)
    return _with_experiment_label(full.recommendations, FULL).union(
        _with_experiment_label(filtered.recommendations, FILTERED)
    )


def _with_experiment_label(recommendations: DataFrame, experiment: str) -> DataFrame:
    return recommendations.drop("run_id").select(
        F.lit(experiment).alias("experiment"), "*"
    )
