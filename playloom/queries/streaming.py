"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from playloom.queries.ingest import write_csv_exports
from playloom.queries.shared_sql import (
    CLEAN_VALUE_EXPR,
    PAIRS_CTE,
    PARSED_LINES_CTE,
    FEED_RECORDS_CTE,
    SAVED_RUNS_CTE,
    SCORE_EXPR,
    build_top_ten_sql,
)
from playloom.sources.csv_files import stream_lines
from playloom.sources.store import Store
from playloom.sources.tables import read_log, read_models, read_runs, stream_feed
from playloom.streaming import activity, ingest
from playloom.streaming.models import maintain_best_model, track_model_errors


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return load statistics for each file."""
    return ingest.start_csv_ingest(
        stream_lines(spark, write_csv_exports(spark, data_dir)), Store.scratch(spark)
    ).result()


STREAM_CSV_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, count(*) - count(reason) AS good_lines, count(reason) AS bad_lines,
    count(*) FILTER (reason IS NULL AND fields[3] = 'purchase') AS purchase_rows,
    count(*) FILTER (reason IS NULL AND fields[3] = 'play') AS play_rows,
    coalesce(sum(try_cast(fields[4] AS DOUBLE)) FILTER (reason IS NULL AND fields[3] = 'play'), 0) AS play_hours
FROM checked_lines GROUP BY file_name"""


def stream_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned interaction log from the streaming feed."""
    return ingest.maintain_clean_log(
        stream_feed(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_CLEAN_LOG_SQL = f"""
WITH {FEED_RECORDS_CTE} SELECT user_id, game, action, {CLEAN_VALUE_EXPR} AS value FROM used_records GROUP BY user_id, game, action"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, duplicate rows and data quality violations per feed batch."""
    return ingest.monitor_quality(
        stream_feed(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_QUALITY_MONITOR_SQL = """
SELECT batch_no, count(*) AS records, sum(copies - 1)::BIGINT AS resent_rows,
    count(*) FILTER (user_id IS NULL OR game IS NULL) AS null_key_records,
    count(*) FILTER (action IS NULL OR action NOT IN ('purchase', 'play')) AS bad_action_records,
    count(*) FILTER (action = 'purchase' AND value IS DISTINCT FROM 1) AS bad_purchase_records,
    count(*) FILTER (action = 'play' AND (value IS NULL OR NOT isfinite(value) OR value <= 0)) AS bad_play_records
FROM (SELECT *, count(*) AS copies FROM interaction_feed GROUP BY ALL) GROUP BY batch_no"""


def stream_daily_game_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily purchases, players and hours per game, including late-arriving records."""
    return activity.maintain_daily_activity(
        stream_feed(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_DAILY_GAME_ACTIVITY_SQL = f"""
WITH {FEED_RECORDS_CTE}
SELECT make_timestamp(epoch_us(logged_at))::DATE AS activity_date, game,
    count(*) FILTER (action = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (action = 'play') AS players,
    sum(value) FILTER (action = 'play' AND isfinite(value)) AS hours
FROM used_records WHERE logged_at IS NOT NULL GROUP BY ALL"""


def stream_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top ten games by purchases, by hours and by players."""
    return activity.maintain_top_games(
        stream_feed(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_TOP_GAMES_SQL = f"""
WITH {FEED_RECORDS_CTE},
amounts AS (
    SELECT 'total_purchase' AS metric, game, count(*) AS amount FROM used_records WHERE action = 'purchase' GROUP BY ALL
    UNION ALL SELECT 'total_play_instance', game, count(DISTINCT user_id)
        FROM used_records WHERE action = 'play' GROUP BY ALL
    UNION ALL SELECT 'total_play_hours', game, sum(value)
        FROM used_records WHERE action = 'play' AND isfinite(value) GROUP BY ALL
) {build_top_ten_sql("game")}"""


def stream_newly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose new plays take them above five games, qualifying them for the active-player model."""
    log_df = read_log(spark, data_dir)
    feed_df = stream_feed(spark, data_dir)
    return activity.maintain_newly_active_users(
        log_df, feed_df, Store.scratch(spark)
    ).result()


STREAM_NEWLY_ACTIVE_USERS_SQL = f"""
WITH {PAIRS_CTE}, {FEED_RECORDS_CTE},
pairs_now AS (
    SELECT user_id, game FROM (FROM interactions UNION ALL SELECT user_id, game, action, value FROM records)
    WHERE user_id IS NOT NULL AND game IS NOT NULL AND action = 'play' AND isfinite(value)
    GROUP BY user_id, game HAVING sum(value) > 0
),
counted AS (
    SELECT user_id, (SELECT count(*) FROM pairs WHERE user_id = pairs_now.user_id) AS games_before,
        count(*) AS games_now
    FROM pairs_now GROUP BY user_id
)
SELECT * FROM counted WHERE games_before <= 5 AND games_now > 5"""


def stream_purchase_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's play count and time to first play within the next 24 hours."""
    return activity.maintain_purchase_outcomes(
        stream_feed(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_PURCHASE_TO_PLAY_SQL = f"""
WITH {FEED_RECORDS_CTE}, timed AS (SELECT *, epoch_us(logged_at) AS micros FROM used_records WHERE logged_at IS NOT NULL)
SELECT bought.record_id, bought.user_id, bought.game, count(played.record_id) AS plays,
    min(played.micros - bought.micros) // 1000000 AS seconds_to_play
FROM timed AS bought LEFT JOIN timed AS played
    ON played.action = 'play' AND played.user_id = bought.user_id AND played.game = bought.game
    AND played.micros - bought.micros BETWEEN 0 AND 86400000000
WHERE bought.action = 'purchase' GROUP BY ALL"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's coverage and error per feed batch, to indicate when to retrain."""
    return track_model_errors(
        stream_feed(spark, data_dir), read_models(spark, data_dir), Store.scratch(spark)
    ).result()


STREAM_MODEL_ERROR_SQL = f"""
WITH {FEED_RECORDS_CTE}, {SAVED_RUNS_CTE},
batch_pairs AS (
    SELECT batch_no, user_id, game, ln(1 + sum(value)) AS rating FROM used_records
    WHERE action = 'play' AND isfinite(value) GROUP BY batch_no, user_id, game HAVING sum(value) > 0
),
misses AS (
    SELECT run_id, batch_no, rating - {SCORE_EXPR} AS miss FROM (saved CROSS JOIN batch_pairs)
    LEFT JOIN user_factors AS u USING (run_id, user_id) LEFT JOIN game_factors AS g USING (run_id, game)
)
SELECT run_id, batch_no, count(*) AS pairs, count(miss) AS predictions, sqrt(avg(miss ** 2)) AS rmse,
    avg(abs(miss)) AS mae
FROM misses GROUP BY ALL"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five games per user from the best stored all-player model, updating its factors as plays arrive."""
    runs_df = read_runs(spark, data_dir)
    models = read_models(spark, data_dir)
    log_df = read_log(spark, data_dir)
    feed_df = stream_feed(spark, data_dir)
    return maintain_best_model(
        log_df, feed_df, runs_df, models, Store.scratch(spark)
    ).result()
