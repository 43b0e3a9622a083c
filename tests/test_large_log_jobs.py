"""Tests that jobs write files of bounded size when the log is too large to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators import grouping
from playloom.plans import incremental, ingest, reports
from playloom.sources.tables import SCHEMAS
from tests.frames import make_df, make_log


@pytest.fixture
def log(no_broadcast, monkeypatch) -> DataFrame:
    monkeypatch.setattr(grouping, "_ROWS_PER_TASK", 100)
    return make_log(
        no_broadcast, [(user, str(user % 7), "play", 1.0) for user in range(1600)]
    )


def max_rows_per_file(df: DataFrame) -> int:
    return df.select(F.input_file_name()).toPandas().value_counts().max()


def test_merged_log_bucket_count_scales_with_log_size(log, store):
    feed_df = make_df(
        store.spark, [(1, 1, None, 3, "3", "play", 2.0)], SCHEMAS["interaction_feed"]
    )
    merged_rows = incremental.merge_into_clean_log(log, feed_df, store).collect()
    table = store.appended("merged_log")
    assert (
        table.marker(min(table.parts().values()))["buckets"][1] == 16
        and max_rows_per_file(table.read_batch(0)) < 150
    )
    assert len(merged_rows) == 1600 and [
        tuple(row) for row in merged_rows if row.last_batch_no
    ] == [(3, "3", "play", 3.0, 1)]


def test_publish_metrics_limits_rows_per_matrix_file(log, store):
    game_metrics_df, user_metrics_df = reports.publish_metrics(log, store)
    assert (game_metrics_df.count(), user_metrics_df.count()) == (
        7,
        1600,
    ) and max_rows_per_file(store.read("user_game_matrix")) < 150


def test_publish_clean_log_limits_rows_per_file(log, store):
    clean_df = ingest.publish_clean_log(log, store)
    assert clean_df.count() == 1600 and max_rows_per_file(clean_df) < 150
