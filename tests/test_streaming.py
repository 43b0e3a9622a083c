"""Tests that streaming jobs match batch results despite out-of-order records, multiple micro-batches and a crash."""

import random
from functools import partial
from operator import mul

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from playloom.queries import streaming as queries
from playloom.queries.shared_sql import CLEAN_CTE, FEED_RECORDS_CTE
from playloom.runtime.parallel import run_concurrently
from playloom.sources.csv_files import stream_lines
from playloom.sources.store import Store
from playloom.sources.tables import read_log, read_models, read_runs, stream_feed
from playloom.streaming import activity, ingest, models
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.stops import fail_before_commit
from tests.test_fitting import brute_force_min_loss, loss

# Reference SQL for each job, keyed by the last table the job writes in a micro-batch.
EXPECTED_SQL = {
    "live_clean_log": queries.STREAM_CLEAN_LOG_SQL,
    "batch_quality": queries.STREAM_QUALITY_MONITOR_SQL,
    "daily_game_activity": queries.STREAM_DAILY_GAME_ACTIVITY_SQL,
    "live_top_games": queries.STREAM_TOP_GAMES_SQL,
    "player_activity": queries.STREAM_NEWLY_ACTIVE_USERS_SQL,
    "purchase_outcomes": queries.STREAM_PURCHASE_TO_PLAY_SQL,
    "batch_model_errors": queries.STREAM_MODEL_ERROR_SQL,
}
FRESH_MODEL = "fresh_models/1e3"
FRESH_LISTS = f"{FRESH_MODEL}/fresh_game_vectors"


def start_job(table: str, store: Store, data_dir: str, feed_dir: str):
    spark = store.spark
    log_df = read_log(spark, data_dir)
    feed_df = stream_feed(spark, feed_dir, files_per_trigger=1)
    jobs = {
        "live_clean_log": lambda: ingest.maintain_clean_log(feed_df, store),
        "batch_quality": lambda: ingest.monitor_quality(feed_df, store),
        "daily_game_activity": lambda: activity.maintain_daily_activity(feed_df, store),
        "live_top_games": lambda: activity.maintain_top_games(feed_df, store),
        "player_activity": lambda: activity.maintain_newly_active_users(
            log_df, feed_df, store
        ),
        "purchase_outcomes": lambda: activity.maintain_purchase_outcomes(
            feed_df, store
        ),
        "batch_model_errors": lambda: models.track_model_errors(
            feed_df, read_models(spark, data_dir), store
        ),
        FRESH_LISTS: lambda: models.maintain_best_model(
            log_df,
            feed_df,
            read_runs(spark, data_dir),
            read_models(spark, data_dir),
            store,
        ),
    }
    return jobs[table]()


@pytest.fixture(scope="module")
def live_store(spark, tmp_path_factory) -> Store:
    return Store(spark, str(tmp_path_factory.mktemp("live")))


@pytest.fixture(scope="module")
def results(spark, odd_dir, live_store, tmp_path_factory):
    """Return each job's result after a crash in its second micro-batch and a restart with a third input file."""
    tables = [FRESH_LISTS, *EXPECTED_SQL]
    feed_dir = tmp_path_factory.mktemp("feed")
    rows = odd_tables.build()["interaction_feed"]
    random.Random(1).shuffle(rows)
    # Sort corrections (negative values) last so they arrive after the records they offset.
    rows.sort(key=lambda row: row[-1] is not None and row[-1] < 0)

    def run_job(table: str):
        return start_job(
            table, Store(spark.newSession(), live_store.folder), odd_dir, str(feed_dir)
        ).result()

    def assert_job_fails(table: str) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job(table)

    odd_tables.write_part(feed_dir, "interaction_feed", 1, rows[:220])
    odd_tables.write_part(feed_dir, "interaction_feed", 2, rows[220:440])
    with fail_before_commit(*map(live_store.path, tables), batch=2):
        run_concurrently(spark, (partial(assert_job_fails, table) for table in tables))
    odd_tables.write_part(feed_dir, "interaction_feed", 3, rows[440:])
    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(run_job, table) for table in tables)),
        )
    )


@pytest.mark.parametrize("table", EXPECTED_SQL)
def test_records_are_processed_exactly_once(results, odd_dir, table):
    assert_matches_sql(results[table], odd_dir, EXPECTED_SQL[table])


def test_invalid_records_are_quarantined_exactly_once(results, live_store, odd_dir):
    sql = f"""WITH {FEED_RECORDS_CTE} SELECT record_id FROM records EXCEPT SELECT record_id FROM used_records
        WHERE if(action = 'purchase', value = 1, isfinite(value) AND value > 0)"""
    quarantine_df = (
        live_store.appended("record_quarantine").read().filter("size(faults) > 0")
    )
    assert_same_rows(quarantine_df.select("record_id"), fetch_sql_rows(odd_dir, sql))


def test_refreshed_game_vectors_minimise_loss_on_combined_log_and_feed(
    results, live_store, odd_dir
):
    sql = f"""WITH {CLEAN_CTE}, {FEED_RECORDS_CTE} SELECT (user_id, game), ln(1 + sum(value))
        FROM (FROM used UNION ALL BY NAME FROM used_records) WHERE action = 'play' AND isfinite(value)
        GROUP BY user_id, game HAVING sum(value) > 0"""
    ratings_by_user_game = dict(fetch_sql_rows(odd_dir, sql))
    users = live_store.current(f"{FRESH_MODEL}/fresh_user_id_vectors").collect()
    refreshed_games = (
        live_store.appended(f"{FRESH_MODEL}/fresh_game_vectors").read_batch(3).collect()
    )
    assert refreshed_games and {row.run_id for row in users} == {"1e3"}
    for _, game, features in refreshed_games:
        ratings = np.array(
            [ratings_by_user_game.get((user.user_id, game), 0) for user in users]
        )
        loss_args = (np.array([user.features for user in users]), ratings, 0.1)
        assert loss(np.array(features), *loss_args) == pytest.approx(
            brute_force_min_loss(*loss_args), rel=1e-5
        )


def test_recommendations_match_top_five_from_stored_vectors(results, live_store):
    store = live_store.section(FRESH_MODEL)
    users, games = (
        store.current(f"fresh_{key}_vectors").collect() for key in ("user_id", "game")
    )
    expected = []
    for user in users:
        top_games = sorted(
            (-sum(map(mul, user.features, game.features)), game.game) for game in games
        )[:5]
        expected += [
            (*user[:2], rank, game, -score, user.refreshed)
            for rank, (score, game) in enumerate(top_games, 1)
        ]
    recommendations_df = results[FRESH_LISTS]
    assert_same_rows(recommendations_df, expected)
    assert (
        recommendations_df.filter("user_id = 80").count() == 5
        and recommendations_df.filter("NOT refreshed").count() > 0
    )


def test_landing_files_are_ingested_exactly_once_after_crash(spark, tmp_path, store):
    landing_dir = tmp_path / "exports"
    landing_dir.mkdir()

    def run_ingest():
        return ingest.start_csv_ingest(
            stream_lines(spark, str(landing_dir)), store
        ).result()

    assert run_ingest().count() == 0
    # The second line is deliberately malformed.
    (landing_dir / "a.csv").write_text("1,A,play,1.5\n1;A;play;1\n")
    with fail_before_commit(store.path("line_quarantine")), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    (landing_dir / "b.csv").write_text("2,A,purchase,1\n2,A,purchase,1\n")

    assert_same_rows(
        run_ingest(), [("a.csv", 1, 1, 0, 1, 1.5), ("b.csv", 2, 0, 2, 0, 0.0)]
    )
    assert (
        store.appended("typed_log").read().count(),
        store.appended("line_quarantine").read().count(),
    ) == (3, 1)


def test_records_are_deduplicated_before_shuffle(spark, tmp_path, store):
    records = [(record_id, 1, None, 1, "A", "purchase", 1.0) for record_id in (1, 2)]
    odd_tables.write_part(tmp_path, "interaction_feed", 1, records * 5000)
    job = ingest.maintain_clean_log(stream_feed(spark, str(tmp_path)), store)

    assert_same_rows(job.result(), [(1, "A", "purchase", 2.0)])
    (dedupe_operator,) = (
        op
        for op in job.queries[0].lastProgress.stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_stream_rejects_existing_table_with_missing_checkpoint(spark, odd_dir, store):
    store.appended("live_clean_log").add(1, read_log(spark, odd_dir))
    with pytest.raises(FileNotFoundError, match="checkpoints/live_clean_log"):
        ingest.maintain_clean_log(stream_feed(spark, odd_dir), store)


def test_job_stops_when_any_query_fails(spark, odd_dir, store):
    with fail_before_commit(store.path("record_quarantine")), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest.monitor_quality(
            stream_feed(spark, odd_dir), store, {"processingTime": "1 second"}
        ).result()
    assert not spark.streams.active
