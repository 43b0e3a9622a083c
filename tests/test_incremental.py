"""Tests that incremental jobs match a full recompute, regardless of interruptions and reruns."""

from pathlib import Path

import pytest

from playloom.functions.log import LOG_COLUMNS
from playloom.operators.changes import additive_metrics
from playloom.operators.cleaning import deduplicate_records, matrix_cells
from playloom.operators.quality import require_unique
from playloom.plans import incremental
from playloom.queries import incremental as queries
from playloom.queries.shared_sql import FEED_RECORDS_CTE
from playloom.sources.tables import read_feed, read_log
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.stops import Stopped, fail_before_commit


def run_with_restarts(job, spark, data_dir, store, last_table: str):
    """Process only batch 1, fail before committing batch 2, resume, then rerun to check idempotency."""
    log_df = read_log(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    job(log_df, feed_df.filter("batch_no = 1"), store)
    with fail_before_commit(store.path(last_table), batch=2), pytest.raises(Stopped):
        job(log_df, feed_df, store)
    parts_after_failure = store.appended(last_table).parts()
    job(log_df, feed_df, store)
    parts_after_resume = store.appended(last_table).parts()
    result_df = job(log_df, feed_df, store)
    assert (
        parts_after_failure.items() < parts_after_resume.items()
        and store.appended(last_table).parts() == parts_after_resume
    )
    return result_df


def test_merge_into_clean_log_recovers_from_failure(spark, odd_dir, store):
    merged_df = run_with_restarts(
        incremental.merge_into_clean_log, spark, odd_dir, store, "merged_log"
    )
    assert_matches_sql(merged_df, odd_dir, queries.MERGE_FEED_INTO_CLEAN_LOG_SQL)
    invalid_record_ids = fetch_sql_rows(
        odd_dir,
        f"WITH {FEED_RECORDS_CTE} SELECT record_id FROM records ANTI JOIN used_records USING (record_id)",
    )
    assert_same_rows(
        store.appended("feed_quarantine").read().select("record_id"), invalid_record_ids
    )


def test_refresh_game_metrics_recovers_from_failure(spark, odd_dir, store):
    history_df = run_with_restarts(
        incremental.refresh_game_metrics, spark, odd_dir, store, "current_game_metrics"
    )
    assert_matches_sql(history_df, odd_dir, queries.REFRESH_GAME_METRICS_SQL)
    full_log_df = read_log(spark, odd_dir).union(
        deduplicate_records(read_feed(spark, odd_dir)).select(*LOG_COLUMNS)
    )
    current_df = store.keyed("current_game_metrics", ["game"]).read().drop("batch_no")
    assert_same_rows(current_df, additive_metrics(matrix_cells(full_log_df)))


def test_extend_mappings_recovers_from_failure(spark, odd_dir, store):
    indices_df = run_with_restarts(
        incremental.extend_mappings, spark, odd_dir, store, "user_id_indices"
    )
    assert_matches_sql(indices_df, odd_dir, queries.EXTEND_INDICES_SQL)


def run_with_late_records(job, spark, data_dir, store):
    """Run the job with a third of each batch arriving late, and check that a rerun adds no commits.

    Return the rows collected before the late records arrive, and the final DataFrame.
    """
    log_df = read_log(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    initial_rows = job(log_df, feed_df.filter("record_id % 3 != 0"), store).collect()
    job(log_df, feed_df, store)
    commit_markers = set(Path(store.folder).rglob("_COMMITTED"))
    final_df = job(log_df, feed_df, store)
    assert set(Path(store.folder).rglob("_COMMITTED")) == commit_markers
    return initial_rows, final_df


def test_late_records_are_merged(spark, odd_dir, store):
    _, merged_df = run_with_late_records(
        incremental.merge_into_clean_log, spark, odd_dir, store
    )
    assert_matches_sql(merged_df, odd_dir, queries.MERGE_FEED_INTO_CLEAN_LOG_SQL)


def test_late_records_update_current_metrics(spark, odd_dir, store):
    _, history_df = run_with_late_records(
        incremental.refresh_game_metrics, spark, odd_dir, store
    )
    full_log_df = read_log(spark, odd_dir).union(
        deduplicate_records(read_feed(spark, odd_dir)).select(*LOG_COLUMNS)
    )
    assert_same_rows(
        store.current("current_game_metrics").drop("batch_no"),
        additive_metrics(matrix_cells(full_log_df)),
    )
    require_unique(history_df, ["batch_no", "game"])


def test_late_records_get_new_indices_without_changing_existing_ones(
    spark, odd_dir, store
):
    initial_rows, indices_df = run_with_late_records(
        incremental.extend_mappings, spark, odd_dir, store
    )
    final_rows = indices_df.collect()
    expected = fetch_sql_rows(odd_dir, queries.EXTEND_INDICES_SQL)
    assert set(initial_rows) < set(final_rows)
    for col_idx in (1, 2):
        assert sorted((row[0], row[col_idx]) for row in final_rows) == sorted(
            (row[0], row[col_idx]) for row in expected
        )
