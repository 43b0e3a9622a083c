"""Recommender input preparation: ratings from playtime, dense indices, deterministic splits and the activity filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.functions.stats import percent, sparsity_percent, total
from playloom.operators.cleaning import hours_played
from playloom.operators.joins import Lookup, join_lookup, join_lookups
from playloom.operators.ordering import with_row_number

# A user is active if they have played more than this many games.
ACTIVE_THRESHOLD = 5
TRAIN_SHARE = 0.8
SEED = 42


def with_rating(playtime: DataFrame) -> DataFrame:
    """Keep rows with positive hours and add `rating`, ln(1 + hours), which reduces the influence of outliers."""
    return playtime.filter(F.col("hours") > 0).withColumn("rating", F.log1p("hours"))


def build_play_pairs(log: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the user-game pairs with positive total playtime, with `hours` and `rating`."""
    return with_rating(hours_played(log, group_cols))


def count_pairs(pairs: DataFrame, key: str, name: str = "pairs") -> DataFrame:
    """Count the pairs per user or game."""
    return pairs.groupBy(key).agg(F.count("*").alias(name))


def build_frequency_index(pairs: DataFrame, key: str) -> DataFrame:
    """Map users or games to a 0-based `<key>_index` by descending pair count, breaking ties by the key as a string."""
    return with_row_number(
        count_pairs(pairs, key),
        [F.desc("pairs"), F.col(key).cast("string")],
        f"{key}_index",
    )


def with_indices(
    pairs: DataFrame, user_index: DataFrame, game_index: DataFrame
) -> DataFrame:
    """Add the user and game indices, and the user's pair count as `game_count`."""
    game_index = game_index.select("game", "game_index")
    user_index = user_index.withColumnRenamed("pairs", "game_count")
    indexed_pairs = join_lookups(
        pairs, Lookup(game_index, "game"), Lookup(user_index, "user_id")
    )
    return indexed_pairs.select(
        *USER_GAME_KEY, "user_id_index", "game_index", "hours", "rating", "game_count"
    )


def with_game_count(pairs: DataFrame) -> DataFrame:
    """Add the user's pair count as `game_count`."""
    return join_lookup(pairs, count_pairs(pairs, "user_id", "game_count"), "user_id")


def is_active(threshold: int = ACTIVE_THRESHOLD) -> Column:
    return F.col("game_count") > threshold


def active_users(pairs: DataFrame, threshold: int = ACTIVE_THRESHOLD) -> DataFrame:
    """Return the users who played more than `threshold` games, with their `game_count`."""
    return count_pairs(pairs, "user_id", "game_count").filter(is_active(threshold))


def with_split(
    pairs: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `split` (train or test). Assignment is hash-based, so it is independent of other rows and of partitioning."""
    return pairs.withColumn(
        "split", F.when(_uniform_hash(seed) < train_fraction, "train").otherwise("test")
    )


def with_fold(pairs: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based `fold`, assigned deterministically as in `with_split`."""
    return pairs.withColumn(
        "fold", (F.floor(_uniform_hash(seed) * num_folds) + 1).cast("int")
    )


def compute_filter_effect(pairs: DataFrame, max_threshold: int = 20) -> DataFrame:
    """Compute the retained users, rows and games, and the sparsity, at each activity threshold from 0 to the maximum.

    A user is retained up to a certain threshold, and a game for as long as its most active player is, so users and
    games are pre-aggregated by the highest threshold they pass.
    """
    users = count_pairs(pairs, "user_id", "game_count")
    games = (
        join_lookup(pairs, users, "user_id")
        .groupBy("game")
        .agg(F.max("game_count").alias("game_count"))
    )
    max_passed_threshold = (
        F.least(F.col("game_count") - 1, F.lit(max_threshold)).cast("int").alias("last")
    )
    threshold_counts = (
        users.groupBy(max_passed_threshold)
        .agg(F.count("*").alias("users"), F.sum("game_count").alias("rows"))
        .unionByName(
            games.groupBy(max_passed_threshold).agg(F.count("*").alias("games")),
            allowMissingColumns=True,
        )
        .unionByName(
            pairs.sparkSession.range(1).select(F.lit(0).alias("last")),
            allowMissingColumns=True,
        )
    )

    def count_retained(name: str) -> Column:
        return total(F.when(F.col("last") >= F.col("threshold"), F.col(name)))

    return (
        threshold_counts.withColumn(
            "threshold", F.explode(F.sequence(F.lit(0), F.lit(max_threshold)))
        )
        .groupBy("threshold")
        .agg(
            total("users").alias("total_users"),
            count_retained("users").alias("active_users"),
            percent(count_retained("users"), total("users")).alias("active_percentage"),
            total("rows").alias("total_rows"),
            count_retained("rows").alias("active_rows"),
            (100 - percent(count_retained("rows"), total("rows"))).alias(
                "reduction_pct"
            ),
            count_retained("games").alias("active_games"),
            sparsity_percent(
                count_retained("rows"), count_retained("users"), count_retained("games")
            ).alias("sparsity_pct"),
        )
    )


def _uniform_hash(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the user-game pair."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *USER_GAME_KEY), 11) / float(
        1 << 53
    )
