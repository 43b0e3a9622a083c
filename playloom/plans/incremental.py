"""Incremental jobs that apply feed batches to stored tables instead of rebuilding them from the log.

Each job first appends new records to its ledger, where each batch's records form a numbered step; the log is step 0.
Changes for all pending steps are computed together, so a backlog needs only one scan of the stored table, and are then
committed one step at a time. Replaying a batch is therefore idempotent, an interrupted job resumes from the first
uncommitted step, and late-arriving records are picked up by the next run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import (
    USER_GAME_KEY,
    USER_GAME_ACTION_KEY,
    has_keys,
    is_valid_row,
    play_hours,
)
from playloom.operators import changes
from playloom.operators.cleaning import clean_log, matrix_cells, plays, get_invalid_rows
from playloom.operators.grouping import estimate_partitions
from playloom.operators.ratings import build_frequency_index, build_play_pairs
from playloom.operators.reshape import union_users_and_games
from playloom.runtime import files
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import materialise, create_scratch_folder
from playloom.sources.ledger import append_new_records
from playloom.sources.store import AppendTable, Store


def merge_into_clean_log(log: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Upsert feed batches into `merged_log`, the clean log plus the `last_batch_no` that updated each row.

    Records with a null key or unknown action go to `feed_quarantine`.
    """
    table = store.keyed("merged_log", USER_GAME_ACTION_KEY)
    quarantine = store.appended("feed_quarantine")

    def initialise_table() -> None:
        if not table.has(0):
            # Use one bucket per cleaning task so that later joins sort no more data per task than cleaning held.
            num_buckets = estimate_partitions(
                store.spark, log.filter(is_valid_row()).count()
            )
            table.with_buckets(num_buckets).add(0, _as_batch_zero(clean_log(log)))

    records, _ = run_concurrently(
        store.spark,
        [
            partial(append_new_records, feed, store, "merged_log_ledger"),
            initialise_table,
        ],
    )

    def upsert_pending_rows() -> None:
        pending = _filter_after_step(records, table.last_batch())
        updates = clean_log(pending, within=["step", "batch_no"])
        commit_steps(
            changes.clean_log_versions(
                table.lookup(pending.select(*USER_GAME_ACTION_KEY).distinct()), updates
            ),
            [table],
        )

    def quarantine_invalid_rows() -> None:
        commit_steps(
            get_invalid_rows(_filter_after_step(records, quarantine.last_batch())).drop(
                "as_of_batch"
            ),
            [quarantine],
        )

    run_concurrently(store.spark, [upsert_pending_rows, quarantine_invalid_rows])
    return table.read().withColumnRenamed("batch_no", "last_batch_no")


def refresh_game_metrics(log: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Upsert the games affected by each batch into `current_game_metrics` and return `game_metrics_history`.

    Only the affected cells of `current_matrix` are looked up, so a popular game's players are never recounted.
    Late-arriving records appear in the history from the latest batch onwards; earlier entries are not backfilled.
    """
    cells = store.keyed("current_matrix", USER_GAME_KEY)
    metrics = store.keyed("current_game_metrics", ["game"])
    initial_cells = cells.add(0, lambda: _as_batch_zero(matrix_cells(log)))
    initial_metrics = metrics.add(
        0, _as_batch_zero(changes.additive_metrics(initial_cells))
    )
    history = store.keyed(
        "game_metrics_history", ["batch_no", "game"], initial_metrics.schema
    )

    last_step = min(table.last_batch() or 0 for table in (cells, metrics, history))
    pending = _filter_after_step(
        append_new_records(feed, store, "game_metrics_ledger"), last_step
    ).withColumn("batch_no", F.col("as_of_batch"))
    updates = materialise(matrix_cells(pending, within=["step", "batch_no"]))
    new_cells = materialise(
        changes.cell_versions(
            cells.lookup(updates.select(*USER_GAME_KEY).distinct(), last_step), updates
        )
    )
    new_metrics = changes.metric_versions(
        metrics.lookup(updates.select("game").distinct(), last_step), new_cells
    )
    commits = [(new_cells.drop("change"), [cells]), (new_metrics, [metrics, history])]
    run_concurrently(
        store.spark, (partial(commit_steps, *commit) for commit in commits)
    )
    return history.read().select("batch_no", "game", *changes.ADDITIVE_METRICS)


def extend_mappings(log: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Assign the next available indices to each batch's new players and games. Existing indices never change.

    Maintains `user_id_indices` and `game_indices`, and returns their union with the columns side, entity,
    entity_index and batch_no (the batch that added the entry).
    """
    tables = {key: store.keyed(f"{key}_indices", [key]) for key in USER_GAME_KEY}
    is_initialised = all(table.has(0) for table in tables.values())
    pairs = (
        None
        if is_initialised
        else materialise(build_play_pairs(log).select(*USER_GAME_KEY))
    )
    play_records = append_new_records(
        plays(feed).filter(has_keys() & (play_hours() > 0)), store, "indices_ledger"
    )

    def extend_mapping(key: str) -> DataFrame:
        table = tables[key]
        table.add(
            0, lambda: _as_batch_zero(build_frequency_index(pairs, key).drop("pairs"))
        )
        pending = _filter_after_step(play_records, table.last_batch())
        existing = table.lookup(pending.select(key).distinct())
        commit_steps(
            changes.assign_new_indices(
                existing, pending, key, table.all_versions().count()
            ),
            [table],
        )
        return table.all_versions().withColumnRenamed(f"{key}_index", "entity_index")

    return union_users_and_games(
        *run_concurrently(
            store.spark, (partial(extend_mapping, key) for key in USER_GAME_KEY)
        )
    )


def commit_steps(rows: DataFrame, tables: Sequence[AppendTable]) -> None:
    """Append the rows to every table, one `step` at a time in ascending order. The rows are computed only once."""
    spark = rows.sparkSession
    schema = rows.drop("step").schema
    staging_folder = f"{create_scratch_folder(spark)}/steps"
    rows.write.partitionBy("step").parquet(staging_folder)
    paths = {
        int(path.rpartition("=")[2]): path
        for path in files.glob(spark, f"{staging_folder}/step=*")
    }
    rows_by_step = {
        step: spark.read.schema(schema).parquet(path) for step, path in paths.items()
    }
    run_concurrently(spark, (partial(table.add_all, rows_by_step) for table in tables))


def _filter_after_step(records: DataFrame, last_step: int | None) -> DataFrame:
    return records.filter(F.col("step") > (last_step or 0))


def _as_batch_zero(rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch_no", F.lit(0))
