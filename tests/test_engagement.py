"""Tests for cleaning and engagement metrics, using a log small enough to verify by hand."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from playloom.functions.log import LOG_COLUMNS, USER_GAME_KEY, USER_GAME_ACTION_KEY
from playloom.functions.stats import pearson
from playloom.operators import behaviour, engagement, quality
from playloom.operators.cleaning import clean_log, matrix_cells, get_invalid_rows
from playloom.plans import ingest, reports
from playloom.sources.tables import read_log
from tests.compare import assert_same_rows
from tests.frames import make_log, get_physical_plan

MICRO_LOG = [
    (1, "A", "purchase", 1.0),
    (1, "A", "purchase", 1.0),
    (1, "A", "play", 0.2),
    (1, "A", "play", 1.9),
    (1, "B", "purchase", 1.0),
    (2, "A", "purchase", 1.0),
    (2, "A", "play", 10.0),
    (3, "C", "play", 4.0),
    (3, "A", "purchase", 1.0),
]


@pytest.fixture
def log(spark):
    return make_log(spark, MICRO_LOG)


def test_detects_duplicates_at_each_key_granularity(log):
    assert_same_rows(
        quality.duplicates(log, LOG_COLUMNS), [(1, "A", "purchase", 1.0, 2)]
    )
    assert_same_rows(quality.duplicates(log, USER_GAME_KEY), [(1, "A", 4), (2, "A", 2)])
    assert_same_rows(
        quality.duplicates(log, USER_GAME_ACTION_KEY),
        [(1, "A", "play", 2), (1, "A", "purchase", 2)],
    )


def test_clean_log_counts_purchases_and_sums_only_finite_hours(spark):
    valid_rows = [(1, "A", "purchase", value) for value in (None, 7.0)] + [
        (1, "B", "play", nan)
    ]
    valid_rows += [(1, "A", "play", value) for value in (3.0, -1.0, None, nan, inf)]
    log_df = make_log(
        spark,
        [
            *valid_rows,
            (None, "A", "play", 1.0),
            (1, "A", "Play", 1.0),
            (1, "A", None, 1.0),
        ],
    )
    assert_same_rows(
        clean_log(log_df),
        [(1, "A", "purchase", 2.0), (1, "A", "play", 2.0), (1, "B", "play", None)],
    )
    assert_same_rows(
        get_invalid_rows(log_df).select("reason"),
        zip(["null_key", "unknown_action", "unknown_action"]),
    )


def test_user_history_includes_raw_and_clean_rows(log):
    expected = [
        (stage, *row) for stage in ("raw", "clean") for row in MICRO_LOG if row[0] == 3
    ]
    assert_same_rows(quality.get_user_history(log, 3), expected)


def test_register_clean_log_creates_full_and_per_action_views(spark, log, store):
    ingest.register_clean_log(ingest.publish_clean_log(log, store), "tidy")
    assert spark.sql("SELECT count(*) FROM tidy").first()[0] == 7
    assert spark.sql("SELECT sum(value) FROM tidy_purchases").first()[0] == 5
    assert spark.sql("SELECT sum(value) FROM tidy_plays").first()[0] == pytest.approx(
        16.1
    )
    with pytest.raises(ValueError, match="must be unique"):
        ingest.register_clean_log(log, "untidy")


def test_game_metrics_are_null_for_empty_groups(log):
    expected = [
        ("A", 4.0, 2, 12.1, 6.05, 10.0, 2.1, 2, 1, 1, 2, None),
        ("B", 1.0, None, None, None, None, None, 1, None, 1, None, None),
        ("C", None, 1, 4.0, 4.0, 4.0, 4.0, None, None, None, None, 1),
    ]
    assert_same_rows(engagement.game_metrics(matrix_cells(log)), expected)


def test_game_metrics_plan_has_one_filtered_scan_and_no_join(spark, small_dir):
    plan = get_physical_plan(
        engagement.game_metrics(matrix_cells(read_log(spark, small_dir)))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "In(action, [play,purchase])" in plan


def test_correlation_is_null_for_constant_metric(spark):
    log_df = make_log(
        spark,
        [
            (user, "A", action, float(user))
            for user in (1, 2, 3)
            for action in ("purchase", "play")
        ],
    )
    correlations_df = behaviour.correlations(
        engagement.user_metrics(matrix_cells(log_df)), behaviour.USER_METRICS_SPEC
    )
    assert [(row.points, row.correlation) for row in correlations_df.collect()] == [
        (3, None)
    ] * 3


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(196, numPartitions=4).withColumn("constant", F.lit(1.0))
    assert df.agg(pearson(F.col("constant"), F.col("id"))).first()[0] is None


def test_quality_report_writes_check_results_and_rejects_schema_mismatch(log, store):
    dirty_df = log.union(
        make_log(
            log.sparkSession,
            [(4, "A", "play", nan)] * 10_000 + [(None, "A", "refund", 1.0)] * 2,
        )
    )
    report = dict(reports.publish_quality_report(dirty_df, store).collect())
    assert report["bad_value_rows"] == 10_000
    for check_name in [*reports.DUPLICATE_CHECKS, "bad_value_rows"]:
        assert store.read(check_name).count() == report[check_name]
    with pytest.raises(ValueError, match="expected the columns"):
        reports.publish_quality_report(
            log.withColumn("user_id", log.user_id.cast("string")), store
        )


def test_rerun_overwrites_engagement_report(log, store):
    reports.publish_engagement_report(log.filter("user_id = 2"), store)
    metrics = dict(reports.publish_engagement_report(log, store).collect())

    assert metrics["sparsity_pct"] == pytest.approx(100 * (1 - 5 / 9))
    assert [row.game for row in store.read("game_metrics").collect()] == ["A", "B", "C"]
    assert_same_rows(store.read("user_bins"), [(0, 3, 100.0)])
    assert store.read("top_games").select("metric").distinct().count() == 3
    assert store.read("top_users").select("metric").distinct().count() == 2
    for entity in ("game", "user"):
        total_points = (
            store.read(f"{entity}_scatter_density").groupBy().sum("points").first()[0]
        )
        assert total_points == sum(
            row.points for row in store.read(f"{entity}_correlations").collect()
        )
