"""Clean and aggregate the raw log, where a purchase or a play may span any number of rows.

Each aggregation needs a single shuffle; a large log is counted first to size its tasks. `within` lists additional
grouping columns, such as the feed's batch_no.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import (
    USER_GAME_KEY,
    USER_GAME_ACTION_KEY,
    has_keys,
    is_play,
    is_purchase,
    is_valid_row,
    play_hours,
    invalid_reason,
)
from playloom.operators.grouping import aggregate


def clean_log(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per user, game and action. `value` is the purchase row count or the sum of finite play hours."""
    value = F.when(is_purchase(), F.count("*").cast("double")).otherwise(
        F.sum(play_hours())
    )
    return aggregate(
        log.filter(is_valid_row()),
        [*within, *USER_GAME_ACTION_KEY],
        value.alias("value"),
    )


def plays(log: DataFrame) -> DataFrame:
    return log.filter(is_play())


def purchases(log: DataFrame) -> DataFrame:
    return log.filter(is_purchase())


def get_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its rejection `reason`."""
    return log.filter(~is_valid_row()).withColumn("reason", invalid_reason())


def matrix_cells(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the non-empty cells of the user-game matrix, with `purchases`, a `played` flag and `hours`."""
    return aggregate(
        log.filter(is_valid_row()),
        [*within, *USER_GAME_KEY],
        F.count_if(is_purchase()).alias("purchases"),
        F.bool_or(is_play()).alias("played"),
        F.sum(play_hours()).alias("hours"),
    )


def owned_games(log: DataFrame) -> DataFrame:
    """Return the distinct user-game pairs with a purchase or a play."""
    return aggregate(log.filter(is_valid_row()), USER_GAME_KEY)


def filter_finite_plays(log: DataFrame) -> DataFrame:
    """Return the play rows that have a user, a game and a finite value."""
    return log.filter(has_keys() & is_play() & play_hours().isNotNull())


def hours_played(
    log: DataFrame, within: Sequence[str] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Sum finite play values into `hours` per user and game. Corrections can make the total zero or negative."""
    return aggregate(
        filter_finite_plays(log),
        [*within, *USER_GAME_KEY],
        F.sum("value").alias("hours"),
        together=together,
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by record_id. Redelivered records are identical, so it does not matter which is kept."""
    return feed.dropDuplicates(["record_id"])
