"""Purchase and play behaviour across games or users: correlations, scatter density grids and top-k rankings."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.stats import pearson
from playloom.operators.charts import density_grid
from playloom.operators.ordering import get_top_k_per_group


@dataclass(frozen=True)
class MetricsSpec:
    """Describes a metrics table: its key, the column for each measure, and which measures to correlate and rank."""

    name: str
    key: str
    measures: Mapping[str, str]
    comparisons: Mapping[str, tuple[str, str]]
    ranked: tuple[str, ...]


GAME_METRICS_SPEC = MetricsSpec(
    name="game",
    key="game",
    measures={
        "purchases": "total_purchase",
        "instances": "total_play_instance",
        "hours": "total_play_hours",
    },
    comparisons={
        "purchase_play_instance_corr": ("purchases", "instances"),
        "purchase_play_hours_corr": ("purchases", "hours"),
        "play_hours_instance_corr": ("hours", "instances"),
    },
    ranked=("purchases", "hours", "instances"),
)
USER_METRICS_SPEC = MetricsSpec(
    name="user",
    key="user_id",
    measures={
        "purchases": "user_total_purchases",
        "instances": "user_play_instances",
        "hours": "user_total_play_hours",
    },
    comparisons={
        "user_purchase_play_hours_corr": ("purchases", "hours"),
        "user_purchase_play_instances_corr": ("purchases", "instances"),
        "user_play_hours_vs_instances_corr": ("hours", "instances"),
    },
    ranked=("purchases", "hours"),
)


def correlations(metrics: DataFrame, subject: MetricsSpec) -> DataFrame:
    """Compute each comparison's Pearson correlation in one pass, over the `points` where both measures are non-null."""
    results = []
    for name, measure_pair in subject.comparisons.items():
        x, y = (F.col(subject.measures[measure]) for measure in measure_pair)
        num_points = F.count_if(x.isNotNull() & y.isNotNull())
        results.append(
            F.struct(
                F.lit(name).alias("comparison"),
                num_points.alias("points"),
                pearson(x, y).alias("correlation"),
            )
        )
    return metrics.agg(F.array(*results).alias("results")).select(F.inline("results"))


def scatter_density(metrics: DataFrame, subject: MetricsSpec) -> DataFrame:
    """Compute a 2D histogram for each pair of measures, since a scatter plot would have too many points to draw."""
    charts = [
        F.struct(
            F.lit(f"{x}_{y}").alias("chart"),
            F.col(subject.measures[x]).cast("double").alias("x"),
            F.col(subject.measures[y]).cast("double").alias("y"),
        )
        for x, y in combinations(subject.measures, 2)
    ]
    points = metrics.select(subject.key, F.inline(F.array(*charts))).dropna(
        subset=["x", "y"]
    )
    grid = density_grid(points, ["chart"], "x", "y")
    return grid.select(
        F.lit(subject.name).alias("subject"), "chart", "x_bin", "y_bin", "points"
    )


def top_k_by_measure(
    metrics: DataFrame, subject: MetricsSpec, k: int = 10
) -> DataFrame:
    """Return the top k rows for each ranked measure.

    Amounts are compared at two decimal places so that floating-point summation order cannot break a tie.
    """
    measure_columns = [
        F.col(subject.measures[measure]).cast("double") for measure in subject.ranked
    ]
    unpivoted = metrics.select(subject.key, *measure_columns).unpivot(
        subject.key, None, "metric", "amount"
    )
    sort_keys = [F.round("amount", 2).desc(), subject.key]
    top_k = get_top_k_per_group(
        unpivoted.filter(F.col("amount").isNotNull()), ["metric"], sort_keys, k
    )
    return top_k.select("metric", "place", subject.key, "amount")
