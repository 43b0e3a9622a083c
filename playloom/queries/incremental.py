"""Queries that incrementally update stored tables from feed batches."""

from pyspark.sql import DataFrame, SparkSession

from playloom.plans import incremental
from playloom.queries.shared_sql import (
    CLEAN_CTE,
    CLEAN_VALUE_EXPR,
    INDICES_CTE,
    FEED_RECORDS_CTE,
)
from playloom.sources.store import Store
from playloom.sources.tables import read_feed, read_log

_ALL_RECORDS_CTE = f"""{CLEAN_CTE}, {FEED_RECORDS_CTE},
everything AS (
    SELECT 0 AS batch_no, * FROM used UNION ALL SELECT batch_no, user_id, game, action, value FROM used_records
)"""


def merge_feed_into_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every feed batch into the stored clean log and return the result."""
    return incremental.merge_into_clean_log(
        read_log(spark, data_dir), read_feed(spark, data_dir), Store.scratch(spark)
    )


MERGE_FEED_INTO_CLEAN_LOG_SQL = f"""
WITH {_ALL_RECORDS_CTE}
SELECT user_id, game, action, {CLEAN_VALUE_EXPR} AS value, max(batch_no) AS last_batch_no
FROM everything GROUP BY user_id, game, action"""


def refresh_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored game metrics and return a snapshot of each game after every batch that affected it."""
    return incremental.refresh_game_metrics(
        read_log(spark, data_dir), read_feed(spark, data_dir), Store.scratch(spark)
    )


REFRESH_GAME_METRICS_SQL = f"""
WITH {_ALL_RECORDS_CTE},
states AS (
    SELECT touched.batch_no, game, user_id, count(*) FILTER (action = 'purchase') AS purchases,
        bool_or(action = 'play') AS has_played, sum(value) FILTER (action = 'play' AND isfinite(value)) AS hours
    FROM (SELECT DISTINCT batch_no, game FROM used_records) AS touched JOIN everything USING (game)
    WHERE everything.batch_no <= touched.batch_no GROUP BY ALL
)
SELECT batch_no, game, nullif(sum(purchases), 0)::DOUBLE AS total_purchase,
    nullif(count(*) FILTER (has_played), 0) AS total_play_instance, sum(hours) AS total_play_hours,
    nullif(count(*) FILTER (NOT has_played), 0) AS purchase_not_played,
    nullif(count(*) FILTER (has_played AND purchases > 0), 0) AS purchased_and_played,
    nullif(count(*) FILTER (purchases = 0), 0) AS played_not_purchased
FROM states GROUP BY ALL"""


def extend_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index mappings with the feed's new users and games appended, so saved models stay valid."""
    return incremental.extend_mappings(
        read_log(spark, data_dir), read_feed(spark, data_dir), Store.scratch(spark)
    )


EXTEND_INDICES_SQL = f"""
WITH {INDICES_CTE},
new_plays AS (
    SELECT * FROM interaction_feed
    WHERE action = 'play' AND user_id IS NOT NULL AND game IS NOT NULL AND isfinite(value) AND value > 0
),
sightings AS (
    SELECT 'user' AS side, user_id::VARCHAR AS entity, user_id_index AS first_index, 0 AS seen FROM user_indices
    UNION ALL SELECT 'game', game, game_index, 0 FROM game_indices
    UNION ALL SELECT 'user', user_id::VARCHAR, NULL, batch_no FROM new_plays
    UNION ALL SELECT 'game', game, NULL, batch_no FROM new_plays
)
SELECT side, entity,
    row_number() OVER (PARTITION BY side ORDER BY min(seen), min(first_index), entity) - 1 AS entity_index,
    min(seen) AS batch_no
FROM sightings GROUP BY side, entity"""
