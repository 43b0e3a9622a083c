"""K-core filtering of the play graph: iteratively prune users and games with too few interactions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.stats import total
from playloom.operators.joins import Lookup, join_lookup, join_lookups
from playloom.operators.ratings import ACTIVE_THRESHOLD, count_pairs
from playloom.runtime.scratch import WorkTable, materialise

_OTHER_SIDE = {"user_id": "game", "game": "user_id"}


def dense_core(
    pairs: DataFrame, min_games: int = ACTIVE_THRESHOLD + 1, min_users: int = 3
) -> DataFrame:
    """Return the largest subset of pairs with at least `min_games` games per user and `min_users` users per game.

    Pruning alternates between users and games. Each iteration decrements one side's counts by the pairs just
    pruned from the other, so later iterations shuffle very little data. The loop runs until nothing is pruned, with
    no iteration limit. The pairs table is rewritten whenever more than half of its rows have been pruned, and only
    the latest version of each table is retained.
    """
    min_counts = {"user_id": min_games, "game": min_users}
    tables = {name: WorkTable(pairs.sparkSession) for name in ("pairs", *min_counts)}
    pairs = tables["pairs"].update(partial(pairs.select, "user_id", "game", "hours"))
    counts = {
        key: tables[key].update(partial(count_pairs, pairs, key)) for key in min_counts
    }
    side = "user_id"
    needs_pruning = True
    num_stored = pairs.count()
    while needs_pruning:
        other = _OTHER_SIDE[side]
        below_min = F.col("pairs") < min_counts[side]
        counts[other] = tables[other].update(
            partial(
                _subtract_dropped_pairs,
                counts[other],
                pairs,
                counts[side].filter(below_min),
                side,
            )
        )
        counts[side] = counts[side].filter(~below_min)
        needs_pruning, num_remaining = (
            counts[other]
            .agg(F.count_if(F.col("pairs") < min_counts[other]), total("pairs"))
            .first()
        )
        if needs_pruning and 2 * num_remaining < num_stored:
            key_filters = [
                Lookup(counts[key].select(key), key, "left_semi") for key in min_counts
            ]
            pairs, num_stored = (
                tables["pairs"].update(partial(join_lookups, pairs, *key_filters)),
                num_remaining,
            )
        side = other

    game_lookup = Lookup(
        counts["game"].withColumnRenamed("pairs", "game_users"), "game"
    )
    user_lookup = Lookup(
        counts["user_id"].withColumnRenamed("pairs", "user_games"), "user_id"
    )
    return join_lookups(pairs, game_lookup, user_lookup).select(
        "user_id", "game", "hours", "user_games", "game_users"
    )


def _subtract_dropped_pairs(
    counts: DataFrame, pairs: DataFrame, dropped: DataFrame, side: str
) -> DataFrame:
    """Decrement the opposite side's counts by the pairs whose `side` key is in `dropped`."""
    key = _OTHER_SIDE[side]
    # Materialise the dropped keys separately for an accurate size estimate; they soon become small enough to broadcast.
    deltas = join_lookup(
        pairs, materialise(dropped.select(side)), side, "left_semi"
    ).select(key, F.lit(-1).alias("pairs"))
    return (
        counts.unionByName(deltas)
        .groupBy(key)
        .agg(F.sum("pairs").alias("pairs"))
        .filter(F.col("pairs") > 0)
    )
