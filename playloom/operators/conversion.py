"""Purchase-to-play conversion and time to first play.

Joining purchases to plays would be a many-to-many join. Instead, the start and end of each conversion window
are merged into one timeline with the play events. The difference in the running play count between the two
markers gives the plays in the window, and the count at the start plus one identifies the first play. The timeline
is range-partitioned, so a skewed user-game key is spread across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY, is_play, is_valid_row
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import with_running_count

CONVERSION_WINDOW = timedelta(hours=24)

# Tie-break order for markers with the same timestamp, which makes both window bounds inclusive.
_OPENS, _PLAYS, _CLOSES = range(3)


def timed_events(records: DataFrame) -> DataFrame:
    """Return valid records with a non-null timestamp, converted to epoch microseconds as `at`."""
    valid_df = records.filter(is_valid_row() & F.col("logged_at").isNotNull())
    return valid_df.select(
        "record_id", *USER_GAME_KEY, "action", F.unix_micros("logged_at").alias("at")
    )


def purchase_outcomes(
    events: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return the in-window `plays` and `seconds_to_play` for each purchase in deduplicated `timed_events` rows."""
    markers = F.when(is_play(), F.lit([_PLAYS])).otherwise(F.lit([_OPENS, _CLOSES]))
    offset = F.when(
        F.col("mark") == _CLOSES, window // timedelta(microseconds=1)
    ).otherwise(0)
    timeline = (
        events.withColumn("mark", F.explode(markers))
        .withColumn("at", F.col("at") + offset)
        .drop("action")
    )
    is_play_marker = F.col("mark") == _PLAYS
    numbered_df = with_running_count(
        timeline, [*USER_GAME_KEY, "at", "mark", "record_id"], is_play_marker, "play_no"
    )

    purchases = (
        numbered_df.filter(~is_play_marker)
        .groupBy("record_id", *USER_GAME_KEY)
        .agg(
            F.min("at").alias("bought_at"),
            (F.max("play_no") - F.min("play_no")).alias("plays"),
            (F.min("play_no") + 1).alias("play_no"),
        )
    )
    joined_df = join_lookup(
        purchases,
        numbered_df.filter(is_play_marker).select("play_no", "at"),
        "play_no",
        "left",
    )
    seconds_to_play = F.when(F.col("plays") > 0, F.expr("(at - bought_at) div 1000000"))
    return joined_df.select(
        "record_id", *USER_GAME_KEY, "plays", seconds_to_play.alias("seconds_to_play")
    )
