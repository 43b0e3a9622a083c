"""Streaming game and player activity metrics."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import (
    USER_GAME_KEY,
    is_play,
    is_purchase,
    is_valid_row,
    play_hours,
)
from playloom.functions.stats import null_if_zero
from playloom.operators.behaviour import GAME_METRICS_SPEC, top_k_by_measure
from playloom.operators.cleaning import plays
from playloom.operators.conversion import (
    CONVERSION_WINDOW,
    purchase_outcomes,
    timed_events,
)
from playloom.operators.joins import join_lookup
from playloom.operators.ratings import ACTIVE_THRESHOLD
from playloom.runtime.scratch import materialise
from playloom.sources.store import SortedTable, Store
from playloom.streaming.dedup import deduplicate_stream, deduplicate_feed
from playloom.streaming.hours import PlayedHours
from playloom.streaming.live import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    write_stream_to_table,
    maintain_table,
)

_SECONDS_PER_DAY = 24 * 60 * 60
_TOP_GAMES_SCHEMA = "metric string, place int, game string, amount double"
_PLAYER_SCHEMA = "user_id bigint, games_before bigint, games_now bigint"
_OUTCOME_SCHEMA = "record_id bigint, user_id bigint, game string, plays bigint, seconds_to_play bigint"


def maintain_daily_activity(
    feed: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain `daily_game_activity`: purchases, players and hours per UTC event date, including late records."""
    event_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("logged_at") / _SECONDS_PER_DAY).cast("int")
    )
    dated_df = feed.filter(F.col("logged_at").isNotNull()).withColumn(
        "activity_date", event_date
    )
    keys = ["activity_date", "game"]
    return maintain_table(
        _aggregate_activity(dated_df, keys), store, "daily_game_activity", keys, trigger
    )


def maintain_top_games(
    feed: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain `game_totals` from the feed and republish `live_top_games` from it after every micro-batch."""
    totals_df = _aggregate_activity(feed, ["game"]).select(
        "game",
        null_if_zero(F.col("purchases")).alias("total_purchase"),
        null_if_zero(F.col("players")).alias("total_play_instance"),
        F.col("hours").alias("total_play_hours"),
    )
    totals_table = store.keyed("game_totals", ["game"], totals_df.schema)

    def publish_top_games(batch_id: int, updates_df: DataFrame) -> None:
        store.publish(
            "live_top_games", top_k_by_measure(totals_table.read(), GAME_METRICS_SPEC)
        )

    live_table = maintain_table(
        totals_df, store, "game_totals", ["game"], trigger, publish_top_games
    )
    return replace(
        live_table, read=partial(store.read, "live_top_games", _TOP_GAMES_SCHEMA)
    )


def maintain_newly_active_users(
    log: DataFrame,
    feed: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
    threshold: int = ACTIVE_THRESHOLD,
) -> LiveTable:
    """Maintain `player_activity`; the result contains users whose feed records put them above the activity threshold.

    Each micro-batch recomputes counts only for the users it contains. A correction can reset a game's hours to 0,
    which may remove a user from the result.
    """
    played_hours = PlayedHours(log, store.section("player_activity_hours"))
    activity_table = store.keyed("player_activity", ["user_id"], _PLAYER_SCHEMA)

    def update_game_counts(batch_id: int, updates_df: DataFrame) -> None:
        hours_by_user = played_hours.of(
            updates_df.select("user_id").distinct(), batch_id
        ).groupBy("user_id")
        counts_df = hours_by_user.agg(
            F.count_if(F.col("log_hours") > 0).alias("games_before"),
            F.count_if(F.col("hours") > 0).alias("games_now"),
        )
        activity_table.add(
            batch_id, counts_df.filter(F.col("games_before") <= threshold)
        )

    live_table = played_hours.follow(feed, trigger, update_game_counts)
    return replace(
        live_table,
        read=lambda: activity_table.read().filter(F.col("games_now") > threshold),
    )


def maintain_purchase_outcomes(
    feed: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
    window: timedelta = CONVERSION_WINDOW,
) -> LiveTable:
    """Maintain `purchase_outcomes`: the play count and time to first play within each purchase's conversion window.

    Each micro-batch recomputes only the purchases whose window could contain one of its events, however late.
    Events are stored sorted by day, so only the days around those in the micro-batch are read.
    """
    events_df = deduplicate_feed(timed_events(feed)).withColumn(
        "day", F.expr(f"at div {_SECONDS_PER_DAY * 10**6}")
    )
    events_table = SortedTable(
        store.spark, store.path("timed_events"), "day", events_df.schema
    )
    outcomes_table = store.keyed("purchase_outcomes", ["record_id"], _OUTCOME_SCHEMA)
    day_offsets = range(ceil(window / timedelta(days=1)) + 1)

    def update_outcomes(batch_id: int, batch_df: DataFrame) -> None:
        purchase_days = {
            day - offset
            for (day,) in batch_df.select("day").distinct().collect()
            for offset in day_offsets
        }
        play_days = {day + offset for day in purchase_days for offset in day_offsets}
        candidates_df = events_table.read().filter(
            F.col("day").isin(play_days)
            & (is_play() | F.col("day").isin(purchase_days))
        )
        affected_df = join_lookup(
            candidates_df.drop("day"),
            batch_df.select(*USER_GAME_KEY).distinct(),
            USER_GAME_KEY,
            "left_semi",
        )
        outcomes_table.add(
            batch_id, lambda: purchase_outcomes(materialise(affected_df), window)
        )

    live_table = write_stream_to_table(
        events_table, events_df, store, trigger, update_outcomes
    )
    return replace(live_table, read=outcomes_table.read)


def _aggregate_activity(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running totals of `purchases`, distinct `players` and `hours` per key.

    Distinct players are counted from separately deduplicated marker rows, so the state consists of many small
    entries distributed across the cluster rather than one growing set of users per game.
    """
    valid_df = feed.filter(is_valid_row())
    measures_df = deduplicate_feed(valid_df).select(
        *keys, is_purchase().alias("bought"), play_hours().alias("hours")
    )
    distinct_players_df = deduplicate_stream(
        plays(valid_df).select(*keys, "user_id"), [*keys, "user_id"]
    )
    combined_df = measures_df.unionByName(distinct_players_df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        F.count_if("bought").alias("purchases"),
        F.count("user_id").alias("players"),
        F.sum("hours").alias("hours"),
    )
