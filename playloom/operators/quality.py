"""Profiling and data quality checks for an interaction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import (
    LOG_COLUMNS,
    USER_GAME_KEY,
    PLAY,
    PURCHASE,
    USER_GAME_ACTION_KEY,
    has_known_action,
    is_invalid_play,
    is_invalid_purchase,
    is_play,
    is_purchase,
    is_valid_row,
)
from playloom.functions.stats import total
from playloom.functions.titles import normalise_title
from playloom.operators.cleaning import clean_log
from playloom.operators.grouping import aggregate
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import get_top_k
from playloom.runtime.scratch import materialise


def summarise_log(log: DataFrame) -> DataFrame:
    """Return one row with the log's row, column, distinct user and distinct game counts."""
    return log.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(log.columns)).alias("total_columns"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("game").alias("unique_games"),
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return one row with a `<column>_nulls` count per column. NaN and empty strings do not count as null."""
    return rows.agg(
        *(
            F.count_if(F.col(name).isNull()).alias(f"{name}_nulls")
            for name in rows.columns
        )
    )


def notable_rows(log: DataFrame) -> DataFrame:
    """Return the distinct rows that are duplicated, invalid or have a bad value, with their `row_count`."""
    row_counts = aggregate(log, LOG_COLUMNS, F.count("*").alias("row_count"))
    return row_counts.filter(
        (F.col("row_count") > 1)
        | ~is_valid_row()
        | is_invalid_purchase()
        | is_invalid_play()
    )


def compute_row_checks(flagged_rows: DataFrame) -> DataFrame:
    """Return one row counting the log's nulls, unknown actions and bad values, given the output of `notable_rows`."""
    checks = {f"{name}_nulls": F.col(name).isNull() for name in LOG_COLUMNS} | {
        "unknown_action_rows": F.col("action").isNotNull() & ~has_known_action(),
        "bad_value_rows": is_invalid_purchase() | is_invalid_play(),
    }
    return flagged_rows.agg(
        *(
            total(F.when(condition, F.col("row_count"))).alias(name)
            for name, condition in checks.items()
        )
    )


def compute_key_checks(pair_counts: DataFrame) -> list[DataFrame]:
    """Summarise `rows_per_pair` as one row each for users and games, with the distinct count and maximum key length."""
    users, games = (
        pair_counts.groupBy(key).agg(F.sum("row_count").alias("row_count"))
        for key in USER_GAME_KEY
    )
    max_lengths = {
        key: F.coalesce(F.max(_text_length(key)), F.lit(0)).alias(f"longest_{key}")
        for key in USER_GAME_KEY
    }
    size_metrics = [
        total("row_count").alias("total_rows"),
        F.lit(len(LOG_COLUMNS)).alias("total_columns"),
    ]
    return [
        users.agg(F.count("user_id").alias("unique_users"), max_lengths["user_id"]),
        games.agg(
            F.count("game").alias("unique_games"), max_lengths["game"], *size_metrics
        ),
    ]


def duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur more than once, with their `row_count`. Nulls are treated as equal."""
    return aggregate(rows, keys, F.count("*").alias("row_count")).filter(
        F.col("row_count") > 1
    )


def rows_per_pair(log: DataFrame) -> DataFrame:
    """Return the `row_count` and the `purchase` and `play` counts per user-game pair, including null keys.

    Pairs are co-located by user, so counting users does not keep state for the same user in many tasks.
    """
    action_counts = (
        F.count_if(F.col("action") == action).alias(action)
        for action in (PURCHASE, PLAY)
    )
    return aggregate(
        log,
        USER_GAME_KEY,
        F.count("*").alias("row_count"),
        *action_counts,
        together=["user_id"],
    )


def find_duplicate_actions(
    pair_counts: DataFrame, flagged_rows: DataFrame
) -> DataFrame:
    """Find duplicate (user, game, action) keys, using `rows_per_pair` for known actions and `notable_rows` otherwise."""
    is_duplicate = F.col("row_count") > 1
    known_actions = pair_counts.filter(is_duplicate).unpivot(
        list(USER_GAME_KEY), [PURCHASE, PLAY], "action", "row_count"
    )
    unknown_actions = (
        flagged_rows.filter(~has_known_action())
        .groupBy(*USER_GAME_ACTION_KEY)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return known_actions.union(unknown_actions).filter(is_duplicate)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError if any value of `keys` occurs more than once."""
    count, example = (
        duplicates(rows, keys).agg(F.count("*"), F.any_value(F.struct(*keys))).first()
    )
    if count:
        raise ValueError(
            f"{', '.join(keys)} must be unique, but {count} values are not, such as {example.asDict()}"
        )


def count_action_labels(log: DataFrame) -> DataFrame:
    """Return each action label with its `row_count` and an `expected` flag marking the two known actions."""
    return (
        log.groupBy("action")
        .agg(F.count("*").alias("row_count"))
        .withColumn("expected", has_known_action())
    )


def find_longest_values(
    cleaned_log: DataFrame, column: str, length_col: str, k: int = 10
) -> DataFrame:
    """Return a column's k longest distinct values by string length, to help detect concatenated ids and stray text."""
    value_stats = cleaned_log.groupBy(column).agg(
        _text_length(column).alias(length_col), F.count("*").alias("clean_rows")
    )
    return get_top_k(value_stats, [F.desc(length_col), column], k).select(
        "place", *value_stats.columns
    )


def bad_value_rows(log: DataFrame) -> DataFrame:
    """Return raw rows whose value is invalid for their action."""
    return log.filter(is_invalid_purchase() | is_invalid_play())


def find_invalid_totals(cleaned_log: DataFrame) -> DataFrame:
    """Return cleaned rows with a purchase total other than 1 or non-positive playtime."""
    return cleaned_log.filter(
        (is_purchase() & (F.col("value") != 1)) | (is_play() & (F.col("value") <= 0))
    )


def find_most_duplicated_user(log: DataFrame) -> int | None:
    """Return the user with the most duplicate rows (lowest id on ties), or None if there are no valid rows."""
    duplicate_counts = aggregate(
        log.filter(is_valid_row()),
        USER_GAME_ACTION_KEY,
        (F.count("*") - 1).alias("repeats"),
    )
    ranked_users = (
        duplicate_counts.groupBy("user_id")
        .agg(F.sum("repeats").alias("repeats"))
        .orderBy(F.desc("repeats"), "user_id")
    )
    return next((row.user_id for row in ranked_users.take(1)), None)


def get_user_history(log: DataFrame, user_id: int | None) -> DataFrame:
    """Return all of a user's rows before (`stage` raw) and after (`stage` clean) cleaning."""
    raw = log.filter(F.col("user_id") == F.lit(user_id)).select(*LOG_COLUMNS)
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(
        clean_log(raw).withColumn("stage", F.lit("clean"))
    )


def find_title_variants(log: DataFrame) -> DataFrame:
    """Find titles that differ only by case, padding or encoding, with the most frequent variant as `main_title`."""
    title_counts = (
        log.filter(F.col("game").isNotNull())
        .groupBy("game")
        .agg(F.count("*").alias("row_count"))
    )
    titles = materialise(
        title_counts.withColumn("folded", normalise_title(F.col("game")))
    ).filter(F.col("folded") != "")
    variant_groups = titles.groupBy("folded").agg(
        F.min_by("game", F.struct(-F.col("row_count"), "game")).alias("main_title"),
        F.count("*").alias("variants"),
    )
    variants = join_lookup(
        titles, variant_groups.filter(F.col("variants") > 1), "folded"
    )
    return variants.select("game", "main_title", "row_count", "variants")


def _text_length(column: str) -> Column:
    return F.length(F.col(column).cast("string"))
