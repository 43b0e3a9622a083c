"""Queries for ingesting CSV exports and cleaning the interaction log."""

from pyspark.sql import DataFrame, SparkSession

from playloom.functions.log import LOG_COLUMNS
from playloom.operators import cleaning, csv_lines
from playloom.plans import ingest, inspection
from playloom.queries.shared_sql import (
    CLEAN_CTE,
    CLEAN_VALUE_EXPR,
    PARSED_LINES_CTE,
    FEED_RECORDS_CTE,
)
from playloom.runtime.scratch import materialise, create_scratch_folder
from playloom.sources.csv_files import write_lines
from playloom.sources.store import Store
from playloom.sources.tables import read_feed, read_log, read_table
from playloom.sources.views import register_views


def write_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Recreate the original CSV files from the archived lines and return the output folder."""
    folder = f"{create_scratch_folder(spark)}/exports"
    write_lines(read_table(spark, data_dir, "log_lines"), folder)
    return folder


def peek_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five lines of each export to check for a header before loading."""
    return csv_lines.first_lines(read_table(spark, data_dir, "log_lines"))


PEEK_LOG_FILES_SQL = """
SELECT file_name, row_number() OVER file::INTEGER AS line_no, line,
    translate(first(line) OVER file, 'ACDEGILMNORSTUV', 'acdegilmnorstuv') = 'user_id,game,action,value' AS has_header
FROM log_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY line_no <= 5"""


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types, showing where malformed fields would make a numeric column a string."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "log_lines"))


INFER_LOG_SCHEMA_SQL = f"""
WITH {PARSED_LINES_CTE},
texts AS (
    SELECT file_name, unnest(['user_id', 'game', 'action', 'value']) AS column_name, unnest(fields) AS text
    FROM checked_lines WHERE has_four
),
counted AS (
    SELECT file_name, column_name, count(text) AS filled_fields,
        count(*) FILTER (NOT regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) AS non_numeric_fields,
        count(try_cast(text AS INTEGER)) FILTER (NOT contains(text, '.')) AS ints,
        count(try_cast(text AS BIGINT)) FILTER (NOT contains(text, '.')) AS bigints
    FROM texts GROUP BY ALL
)
SELECT file_name, column_name, CASE
    WHEN non_numeric_fields > 0 OR filled_fields = 0 THEN 'string'
    WHEN ints = filled_fields THEN 'int' WHEN bigints = filled_fields THEN 'bigint' ELSE 'double'
END AS inferred_type, filled_fields, non_numeric_fields
FROM counted"""


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish malformed lines to a quarantine table with their line numbers and rejection reasons."""
    rejected = csv_lines.rejected_lines(read_table(spark, data_dir, "log_lines"))
    return Store.scratch(spark).publish("rejected_lines", rejected)


REJECTED_CSV_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line, reason
FROM checked_lines QUALIFY reason IS NOT NULL"""


def inspect_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export directly from its file: first lines, header, column types and malformed lines."""
    return inspection.inspect_csv_folder(
        spark, write_csv_exports(spark, data_dir), create_scratch_folder(spark)
    )


INSPECT_CSV_FOLDER_SQL = f"""
SELECT file_name, line_count, first_lines, has_header,
    coalesce(column_types, ['string', 'string', 'string', 'string']) AS column_types,
    coalesce(bad_lines, 0) AS bad_lines, first_bad_line_no, last_bad_line_no
FROM (SELECT file_name, count(*) AS line_count FROM log_lines GROUP BY ALL)
JOIN (
    SELECT file_name, has_header, list(line ORDER BY line_no) AS first_lines FROM ({PEEK_LOG_FILES_SQL}) GROUP BY ALL
) USING (file_name)
LEFT JOIN (
    SELECT file_name, list(inferred_type ORDER BY list_position({list(LOG_COLUMNS)}, column_name)) AS column_types
    FROM ({INFER_LOG_SCHEMA_SQL}) GROUP BY ALL
) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS bad_lines, min(line_no) AS first_bad_line_no, max(line_no) AS last_bad_line_no
    FROM ({REJECTED_CSV_LINES_SQL}) GROUP BY ALL
) USING (file_name)"""


def ingest_csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed four-column table, quarantining malformed lines."""
    return ingest.load_csv(
        write_csv_exports(spark, data_dir), Store.scratch(spark)
    ).rows


INGEST_CSV_LOG_SQL = (
    f"WITH {PARSED_LINES_CTE} SELECT user_id, game, action, value FROM good_lines"
)


def csv_to_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the CSV exports, and return the stored clean log."""
    return ingest.clean_csv_exports(
        spark, write_csv_exports(spark, data_dir), create_scratch_folder(spark)
    )


CSV_TO_CLEAN_LOG_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT user_id, game, action, {CLEAN_VALUE_EXPR} AS value FROM good_lines
WHERE user_id IS NOT NULL AND game IS NOT NULL AND action IN ('purchase', 'play') GROUP BY user_id, game, action"""


def normalise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the clean log (one row per user, game and action), then read it through its SQL view."""
    return ingest.register_clean_log(
        ingest.publish_clean_log(read_log(spark, data_dir), Store.scratch(spark))
    )


NORMALISE_LOG_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def sql_on_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query row counts, totals and new users per game and action in a new session, given only the store folder.

    Publishes the clean log and its users, then overwrites only the clean log to include the feed.
    New users are found by an anti join on the distinct user ids and materialised. As long as that table is small,
    the final join does not shuffle the clean log again.
    """
    log = read_log(spark, data_dir)
    store = Store.scratch(spark)
    store.publish(
        "users", ingest.publish_clean_log(log, store).select("user_id").distinct()
    )
    feed_records = cleaning.deduplicate_records(read_feed(spark, data_dir))
    ingest.publish_clean_log(log.unionByName(feed_records.select(*LOG_COLUMNS)), store)

    new_session = spark.newSession()
    register_views(new_session, store.folder)
    new_users = new_session.sql(
        "SELECT * FROM (SELECT DISTINCT user_id FROM clean_log) LEFT ANTI JOIN users USING (user_id)"
    )
    materialise(new_users).createOrReplaceTempView("newcomers")
    return new_session.sql(
        """SELECT game, action, count(*) AS clean_rows, sum(value) AS total_value,
            count(newcomers.user_id) AS new_users
        FROM clean_log LEFT JOIN newcomers ON clean_log.user_id = newcomers.user_id GROUP BY game, action"""
    )


SQL_ON_STORED_TABLES_SQL = f"""
WITH {CLEAN_CTE}, {FEED_RECORDS_CTE}
SELECT game, action, count(*) AS clean_rows, sum(value) AS total_value,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM used)) AS new_users
FROM (
    SELECT user_id, game, action, {CLEAN_VALUE_EXPR} AS value
    FROM (FROM used UNION ALL BY NAME FROM used_records) GROUP BY user_id, game, action
) GROUP BY ALL"""


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per user and game, reading only the log's purchase rows."""
    return cleaning.clean_log(cleaning.purchases(read_log(spark, data_dir)))


CLEAN_PURCHASES_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE action = 'purchase'"


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum play hours per user and game, reading only the log's play rows."""
    return cleaning.clean_log(cleaning.plays(read_log(spark, data_dir)))


CLEAN_PLAYS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE action = 'play'"
