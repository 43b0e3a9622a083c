"""Hours played per user and game, aggregated across the log and the live feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.operators.cleaning import hours_played, plays
from playloom.sources.store import Store
from playloom.streaming.dedup import deduplicate_feed
from playloom.streaming.live import LiveTable, Trigger, write_stream_to_table


class PlayedHours:
    """Track hours played. Totals from the log are written once to a lookup table bucketed by user.

    Streaming state therefore grows only with the feed, and a micro-batch shuffles only the hours of its own users.
    """

    def __init__(self, log: DataFrame, store: Store):
        self._store = store
        self._in_log = store.keyed("log_hours", USER_GAME_KEY, bucket_by=["user_id"])
        self.at_start = self._in_log.add(0, partial(hours_played, log))
        self._in_feed = store.keyed(
            "feed_hours", USER_GAME_KEY, self.at_start.schema, bucket_by=["user_id"]
        )

    def follow(
        self,
        feed: DataFrame,
        trigger: Trigger,
        after_write: Callable[[int, DataFrame], object],
    ) -> LiveTable:
        """Start aggregating the feed. `after_write` receives each micro-batch's ID and updated user-game rows."""
        return write_stream_to_table(
            self._in_feed,
            hours_played(deduplicate_feed(plays(feed))),
            self._store,
            trigger,
            after_write,
        )

    def of(self, users_df: DataFrame, as_of: int) -> DataFrame:
        """Return total `hours` and their `log_hours` portion per game for distinct users, as of a micro-batch."""
        log_hours_df = self._in_log.lookup(users_df).withColumn(
            "log_hours", F.col("hours")
        )
        grouped = log_hours_df.unionByName(
            self._in_feed.lookup(users_df, as_of), allowMissingColumns=True
        ).groupBy(*USER_GAME_KEY)
        return grouped.agg(
            F.sum("hours").alias("hours"), F.sum("log_hours").alias("log_hours")
        )
