"""K-means clustering of games and users on log-scaled purchases, plays and hours."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.operators.ratings import SEED
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import materialise

CLUSTERS = 4
_RESTARTS = 4


def cluster_games(cells: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Return each game's `purchases`, `players`, `hours` and cluster. Clusters run from least to most played."""
    return assign_clusters(
        _aggregate_totals(cells, "game", "players"),
        ["purchases", "players", "hours"],
        k,
    )


def segment_users(cells: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Return each user's `purchases`, `games_played`, `hours` and cluster. Clusters run from least to most engaged."""
    return assign_clusters(
        _aggregate_totals(cells, "user_id", "games_played"),
        ["purchases", "games_played", "hours"],
        k,
    )


def assign_clusters(
    df: DataFrame, measures: Sequence[str], k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add `cluster_id` using k-means on ln(1 + x) of the measures.

    K-means is fitted on the distinct points, weighted by row count, and the lowest-cost of several restarts is kept.
    Each row is assigned to its nearest centre. Clusters are numbered from 0 by ascending mean of the last feature.
    """
    df = materialise(df)
    features = [F.log1p(measure) for measure in measures]
    centres = _fit_centres(df, features, k, seed)
    squared_distances = F.array(
        *(
            reduce(add, ((x - c) ** 2 for x, c in zip(features, centre)))
            for centre in centres
        )
    )
    nearest_centre = F.array_position(
        squared_distances, F.array_min(squared_distances)
    ).cast("int")

    cluster_means = (
        df.groupBy(nearest_centre.alias("centre"))
        .agg(F.avg(features[-1]).alias("mean"))
        .collect()
    )
    sorted_centre_ids = [
        row.centre
        for row in sorted(cluster_means, key=lambda row: (row.mean, row.centre))
    ]
    return df.withColumn(
        "cluster_id",
        (F.array_position(F.lit(sorted_centre_ids), nearest_centre) - 1).cast("int"),
    )


def _fit_centres(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    weighted_points = materialise(
        df.groupBy(F.array(*features).alias("point")).agg(F.count("*").alias("weight"))
    )
    if weighted_points.isEmpty():
        return [[0.0] * len(features)]
    training_data = weighted_points.select(
        array_to_vector(F.col("point")).alias("features"), "weight"
    )
    estimators = [
        KMeans(k=k, weightCol="weight", seed=seed + restart, tol=0.01)
        for restart in range(_RESTARTS)
    ]
    models = run_concurrently(
        df.sparkSession,
        (partial(estimator.fit, training_data) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _aggregate_totals(
    cells: DataFrame, key: str, played_count_column: str
) -> DataFrame:
    return cells.groupBy(key).agg(
        F.sum("purchases").alias("purchases"),
        F.count_if("played").alias(played_count_column),
        F.greatest(F.sum("hours"), F.lit(0.0)).alias("hours"),
    )
