"""Compute new versions of stored rows from incoming batches.

Each function takes the affected `stored` rows and the incoming data per `step` and `batch_no`, and returns a version
of each affected row for every step that updates it. Each window partition holds at most one row per step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY, USER_GAME_ACTION_KEY
from playloom.functions.stats import null_if_zero
from playloom.operators.engagement import game_metrics
from playloom.operators.ordering import with_row_number

ADDITIVE_METRICS = (
    "total_purchase",
    "total_play_instance",
    "total_play_hours",
    "purchase_not_played",
    "purchased_and_played",
    "played_not_purchased",
)


def clean_log_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return clean-log rows with their cumulative `value` and running maximum `batch_no`."""
    running_columns = {
        "value": F.sum("value").over(_cumulative_window(USER_GAME_ACTION_KEY)),
        "batch_no": F.max("batch_no").over(_cumulative_window(USER_GAME_ACTION_KEY)),
    }
    return _filter_incoming(
        _union_stored_and_incoming(stored, incoming).withColumns(running_columns)
    )


def cell_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return matrix cells with their running totals and a `change` struct of the batch's game metric deltas.

    A delta can be negative: a buyer's first play decrements `purchase_not_played`.
    """
    window = _cumulative_window(USER_GAME_KEY)
    running_totals = _union_stored_and_incoming(stored, incoming).withColumns(
        {
            "purchases": F.sum("purchases").over(window),
            "played": F.bool_or("played").over(window),
            "hours": F.sum("hours").over(window),
            "added": F.struct("purchases", "hours"),
            "played_before": F.count_if("played").over(window)
            > F.col("played").cast("int"),
        }
    )
    current_flags = _engagement_conditions(F.col("purchases") > 0, F.col("played"))
    previous_flags = _engagement_conditions(
        F.col("purchases") > F.col("added.purchases"), F.col("played_before")
    )
    deltas = F.struct(
        F.col("added.purchases").cast("double").alias("total_purchase"),
        F.col("added.hours").alias("total_play_hours"),
        *(
            (
                current_flags[name].cast("bigint") - previous_flags[name].cast("bigint")
            ).alias(name)
            for name in current_flags
        ),
    )
    return (
        _filter_incoming(running_totals)
        .withColumn("change", deltas)
        .drop("added", "played_before")
    )


def additive_metrics(cells: DataFrame) -> DataFrame:
    """Return the game metrics that are sums over cells and can therefore be updated incrementally."""
    return game_metrics(cells).select("game", *ADDITIVE_METRICS)


def metric_versions(stored: DataFrame, updated_cells: DataFrame) -> DataFrame:
    """Compute each game's running `additive_metrics` from the output of `cell_versions`."""
    deltas = updated_cells.groupBy("step", "batch_no", "game").agg(
        *(F.sum(f"change.{name}").alias(name) for name in ADDITIVE_METRICS)
    )
    running_sums = {
        name: F.sum(name).over(_cumulative_window(["game"]))
        for name in ADDITIVE_METRICS
    }
    counts = {
        name: null_if_zero(count)
        for name, count in running_sums.items()
        if name != "total_play_hours"
    }
    return _filter_incoming(
        _union_stored_and_incoming(stored, deltas).withColumns(running_sums | counts)
    )


def assign_new_indices(
    existing: DataFrame, records: DataFrame, key: str, next_index: int
) -> DataFrame:
    """Assign the next indices to users or games not in `existing`, ordered by first step, then by key as a string."""
    first_seen = records.groupBy(key).agg(
        F.min("step").alias("step"), F.min_by("batch_no", "step").alias("batch_no")
    )
    new_keys = with_row_number(
        first_seen.join(existing, key, "left_anti"),
        ["step", F.col(key).cast("string")],
        "position",
    )
    return new_keys.select(
        key, (F.col("position") + next_index).alias(f"{key}_index"), "batch_no", "step"
    )


def _engagement_conditions(purchased: Column, played: Column) -> dict[str, Column]:
    return {
        "total_play_instance": played,
        "purchase_not_played": purchased & ~played,
        "purchased_and_played": purchased & played,
        "played_not_purchased": played & ~purchased,
    }


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.withColumn("step", F.lit(0)).unionByName(incoming)


def _filter_incoming(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("step") > 0)


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
