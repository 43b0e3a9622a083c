"""Data quality queries for profiling and validating the interaction log."""

from pyspark.sql import DataFrame, SparkSession

from playloom.functions.log import LOG_COLUMNS, USER_GAME_KEY, USER_GAME_ACTION_KEY
from playloom.operators import quality, sketches
from playloom.operators.cleaning import clean_log
from playloom.plans.reports import publish_quality_report
from playloom.queries.shared_sql import CLEAN_CTE
from playloom.sources.store import Store
from playloom.sources.tables import read_with_inferred_schema, read_log


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 15 checks on the raw log, covering size, nulls, duplicates, unknown actions, key lengths and invalid values."""
    return publish_quality_report(
        read_with_inferred_schema(spark, data_dir, "interactions"), Store.scratch(spark)
    )


LOG_QUALITY_REPORT_SQL = """
SELECT check_name, coalesce(result, 0)::BIGINT AS result FROM (
    SELECT 'total_rows', count(*) FROM interactions
    UNION ALL SELECT 'total_columns', 4
    UNION ALL SELECT 'unique_users', count(DISTINCT user_id) FROM interactions
    UNION ALL SELECT 'unique_games', count(DISTINCT game) FROM interactions
    UNION ALL SELECT 'user_id_nulls', count(*) - count(user_id) FROM interactions
    UNION ALL SELECT 'game_nulls', count(*) - count(game) FROM interactions
    UNION ALL SELECT 'action_nulls', count(*) - count(action) FROM interactions
    UNION ALL SELECT 'value_nulls', count(*) - count(value) FROM interactions
    UNION ALL SELECT 'duplicate_rows', count(*)
        FROM (SELECT 1 FROM interactions GROUP BY user_id, game, action, value HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_user_games', count(*)
        FROM (SELECT 1 FROM interactions GROUP BY user_id, game HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_user_game_actions', count(*)
        FROM (SELECT 1 FROM interactions GROUP BY user_id, game, action HAVING count(*) > 1)
    UNION ALL SELECT 'unknown_action_rows', count(*) FROM interactions WHERE action NOT IN ('purchase', 'play')
    UNION ALL SELECT 'longest_user_id', max(length(user_id::VARCHAR)) FROM interactions
    UNION ALL SELECT 'longest_game', max(length(game)) FROM interactions
    UNION ALL SELECT 'bad_value_rows', count(*) FROM interactions
        WHERE action = 'purchase' AND value IS DISTINCT FROM 1
            OR action = 'play' AND (value IS NULL OR NOT isfinite(value) OR value <= 0)
) AS checks(check_name, result)"""


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's size and exact distinct user and game counts, without the cost of the full report."""
    return quality.summarise_log(read_log(spark, data_dir))


LOG_SUMMARY_SQL = """
SELECT count(*) AS total_rows, 4 AS total_columns, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT game) AS unique_games
FROM interactions"""


def approx_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user, game and interaction counts and sparsity in a single scan."""
    return sketches.compute_approx_summary(read_log(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw log."""
    return quality.count_nulls(read_log(spark, data_dir))


NULL_COUNTS_SQL = """
SELECT count(*) - count(user_id) AS user_id_nulls, count(*) - count(game) AS game_nulls,
    count(*) - count(action) AS action_nulls, count(*) - count(value) AS value_nulls
FROM interactions"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are duplicated across all four columns."""
    return quality.duplicates(read_log(spark, data_dir), LOG_COLUMNS)


DUPLICATE_ROWS_SQL = "SELECT *, count(*) AS row_count FROM interactions GROUP BY ALL HAVING row_count > 1"


def duplicate_user_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (user_id, game) keys, regardless of action."""
    return quality.duplicates(read_log(spark, data_dir), USER_GAME_KEY)


DUPLICATE_USER_GAMES_SQL = """
SELECT user_id, game, count(*) AS row_count FROM interactions GROUP BY ALL HAVING row_count > 1"""


def duplicate_user_game_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (user_id, game, action) keys: repeated purchases and plays logged across several rows."""
    return quality.duplicates(read_log(spark, data_dir), USER_GAME_ACTION_KEY)


DUPLICATE_USER_GAME_ACTIONS_SQL = """
SELECT user_id, game, action, count(*) AS row_count FROM interactions GROUP BY ALL HAVING row_count > 1"""


def flagged_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean rows of the user with the most duplicates, to spot-check how duplicates are merged."""
    log = read_log(spark, data_dir)
    return quality.get_user_history(log, quality.find_most_duplicated_user(log))


FLAGGED_USER_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
flagged AS (
    SELECT user_id FROM used GROUP BY user_id ORDER BY count(*) - count(DISTINCT (game, action)) DESC, user_id LIMIT 1
)
SELECT 'raw' AS stage, * FROM interactions SEMI JOIN flagged USING (user_id)
UNION ALL SELECT 'clean', * FROM clean SEMI JOIN flagged USING (user_id)"""


def action_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per action label to detect corrupted or unexpected labels before cleaning drops them."""
    return quality.count_action_labels(read_log(spark, data_dir))


ACTION_LABELS_SQL = """
SELECT action, count(*) AS row_count, coalesce(action IN ('purchase', 'play'), false) AS expected
FROM interactions GROUP BY action"""


def longest_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest user ids in the clean log."""
    return quality.find_longest_values(
        clean_log(read_log(spark, data_dir)), "user_id", "id_length"
    )


LONGEST_USER_IDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY id_length DESC, user_id)::INTEGER AS place, *
FROM (SELECT user_id, length(user_id::VARCHAR)::INTEGER AS id_length, count(*) AS clean_rows FROM clean GROUP BY ALL)
QUALIFY place <= 10"""


def longest_game_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest game titles in the clean log."""
    return quality.find_longest_values(
        clean_log(read_log(spark, data_dir)), "game", "title_length"
    )


LONGEST_GAME_TITLES_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY title_length DESC, game)::INTEGER AS place, *
FROM (SELECT game, length(game)::INTEGER AS title_length, count(*) AS clean_rows FROM clean GROUP BY ALL)
QUALIFY place <= 10"""


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean rows with a purchase count other than one or non-positive play hours."""
    return quality.find_invalid_totals(clean_log(read_log(spark, data_dir)))


INVALID_VALUES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE if(action = 'purchase', value <> 1, value <= 0)"


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that differ only in case, whitespace or Unicode form, and so split one game's metrics."""
    return quality.find_title_variants(read_log(spark, data_dir))


TITLE_VARIANTS_SQL = r"""
WITH titles AS (
    SELECT game, count(*) AS row_count,
        trim(regexp_replace(lower(nfc_normalize(game)), '[ \t\x{a0}]+', ' ', 'g'), ' ') AS folded
    FROM interactions GROUP BY game
)
SELECT game, first(game) OVER (PARTITION BY folded ORDER BY row_count DESC, game) AS main_title, row_count,
    count(*) OVER (PARTITION BY folded) AS variants
FROM titles WHERE folded <> '' QUALIFY variants > 1"""
