"""Tests for the shuffle cost of SQL queries on stored tables."""

from playloom.queries.ingest import SQL_ON_STORED_TABLES_SQL, sql_on_stored_tables
from playloom.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql
from tests.frames import make_df, make_log, count_shuffle_records


def test_counts_few_new_users_without_shuffling_clean_log(spark, tmp_path, monkeypatch):
    log_df = make_log(spark, [(user_id, "A", "play", 1.0) for user_id in range(5000)])
    log_df.write.parquet(f"{tmp_path}/interactions.parquet")
    feed_df = make_df(
        spark,
        [(user_id, 1, None, user_id, "B", "play", 2.0) for user_id in (1, 5001)],
        SCHEMAS["interaction_feed"],
    )
    feed_df.write.parquet(f"{tmp_path}/interaction_feed.parquet")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(spark, "newSession", lambda: new_session)

    result_df = sql_on_stored_tables(spark, str(tmp_path))
    assert count_shuffle_records(result_df) < 100
    assert_matches_sql(result_df, str(tmp_path), SQL_ON_STORED_TABLES_SQL)
