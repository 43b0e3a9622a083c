"""Popularity-based recommendations, which need no model and therefore also cover cold-start users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.operators.cleaning import owned_games, plays
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import with_row_number, get_top_k_per_group, get_top_k
from playloom.operators.ratings import count_pairs
from playloom.runtime.scratch import materialise

# Number of top-ranked games whose ownership fits in one 64-bit mask per user.
_BITMASK_WIDTH = 64
_POSITIONS_PER_ROW = 4096


def count_players_per_game(log: DataFrame) -> DataFrame:
    """Count distinct `players` per game, omitting games with none."""
    return count_pairs(owned_games(plays(log)), "game", "players")


def recommend_popular_unowned(
    owned: DataFrame, games: DataFrame, k: int = 5
) -> DataFrame:
    """Return the k unowned games with the most `players` for each user in `owned`, breaking ties by title.

    `owned` may contain duplicate user-game pairs. Most users are served from the top-ranked games using one bitmask
    per user. Only heavy users, who have fewer than k unowned games among those, are joined to the full ranking.
    """
    games = materialise(games.select("game", "players"))
    order_by = [F.desc("players"), "game"]
    top_games = F.broadcast(
        get_top_k(games, order_by, _BITMASK_WIDTH).select(
            "game", "players", (F.col("place") - 1).alias("slot")
        )
    )
    masks = materialise(
        owned.join(top_games, "game", "left")
        .groupBy("user_id")
        .agg(F.expr("coalesce(bit_or(shiftleft(1L, slot)), 0)").alias("mask"))
    )
    is_heavy_user = F.bit_count("mask") > _BITMASK_WIDTH - k
    unowned_top_games = _find_unowned_by_bitmask(masks.filter(~is_heavy_user), k).join(
        top_games, "slot"
    )
    recommendations = unowned_top_games.select("user_id", "place", "game", "players")

    heavy_users = masks.filter(is_heavy_user).select("user_id")
    if heavy_users.count() == 0:
        return recommendations
    pairs = owned.select("user_id", "game").distinct()
    heavy_user_pairs = materialise(
        join_lookup(pairs, materialise(heavy_users), "user_id", "left_semi")
    )
    return recommendations.union(
        _find_top_unowned(
            heavy_user_pairs, with_row_number(games, order_by, "position"), k
        ).select(recommendations.columns)
    )


def _find_unowned_by_bitmask(masks: DataFrame, k: int) -> DataFrame:
    owned_up_to_slot = F.expr(
        f"bit_count(shiftleft(mask, {_BITMASK_WIDTH - 1} - slot))"
    )
    return (
        masks.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.bit_count("mask") + k - 1))
        )
        .withColumn("place", F.col("slot") + 1 - owned_up_to_slot)
        .filter((F.bit_get("mask", "slot") == 0) & (F.col("place") <= k))
    )


def _find_top_unowned(owned: DataFrame, ranked_games: DataFrame, k: int) -> DataFrame:
    """Return each user's k highest-ranked unowned games.

    A user who owns n games needs only the top n + k positions. These are generated in chunks spread across tasks.
    """
    last_position = F.col("pairs") + k - 1
    chunk_start = F.col("start")
    positions = (
        count_pairs(owned, "user_id")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), last_position, F.lit(_POSITIONS_PER_ROW))),
        )
        .repartition("user_id", "start")
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _POSITIONS_PER_ROW - 1, last_position),
                )
            ),
        )
    )
    unowned = join_lookup(positions, ranked_games, "position").join(
        owned, ["user_id", "game"], "left_anti"
    )
    return get_top_k_per_group(unowned, ["user_id"], ["position"], k)
