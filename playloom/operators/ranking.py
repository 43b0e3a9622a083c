"""Ranking metrics that evaluate recommendations against the games users actually played."""

from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.functions.stats import total
from playloom.operators.factors import FactorModels
from playloom.operators.joins import join_lookup
from playloom.operators.popularity import recommend_popular_unowned
from playloom.operators.ratings import count_pairs
from playloom.operators.recommend import LIST_LENGTH, recommend
from playloom.runtime.scratch import materialise
from playloom.runtime.settings import use_default_settings

# Avoids shuffling a table bucketed by user alone when joining on user and game.
_WITHIN_BUCKETS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_ranking_metrics(
    pairs: DataFrame, models: FactorModels, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute each run's hit rate, precision, recall and NDCG at k, averaged over its users that appear in `pairs`."""
    user_counts = count_pairs(pairs, "user_id")
    hits = (
        _with_hits(recommend(models.for_users(user_counts), k), pairs)
        .groupBy("run_id", "user_id")
        .agg(
            F.count("hit").alias("hits"),
            total(F.col("hit") / F.log2(F.col("place") + 1)).alias("gain"),
        )
    )
    ideal_dcg_values = F.lit(
        list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcg_values, F.least("pairs", F.lit(k)).cast("int"))
    return (
        hits.join(user_counts, "user_id")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("users"),
            F.avg((F.col("hits") > 0).cast("int")).alias("hit_rate"),
            F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
            F.avg(F.col("hits") / F.col("pairs")).alias(f"recall_at_{k}"),
            F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def count_next_game_hits(
    train_pairs: DataFrame,
    holdout_pairs: DataFrame,
    model: FactorModels,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Count each user's hits on newly played games, for a single model and for the popularity baseline.

    Targets are the `holdout_pairs` that are not in `train_pairs` but whose user and game were both seen in training.
    Both recommenders exclude the games in the user's training pairs.
    """
    holdout_pairs = materialise(holdout_pairs.select(*USER_GAME_KEY))
    with use_default_settings(holdout_pairs.sparkSession, _WITHIN_BUCKETS):
        new_pairs = materialise(
            holdout_pairs.join(train_pairs, list(USER_GAME_KEY), "left_anti")
        )
    known_game_pairs = join_lookup(
        new_pairs, model.games.rows.select("game"), "game", "left_semi"
    )
    targets = materialise(
        join_lookup(
            known_game_pairs, model.users.rows.select("user_id"), "user_id", "left_semi"
        )
    )
    users = count_pairs(targets, "user_id", "targets")
    owned = materialise(
        join_lookup(
            train_pairs.select(*USER_GAME_KEY),
            users.select("user_id"),
            "user_id",
            "left_semi",
        )
    )

    popularity_recs = _with_hits(
        recommend_popular_unowned(
            owned, count_pairs(train_pairs, "game", "players"), k
        ),
        targets,
    )
    als_recs = _with_hits(recommend(model.for_users(users), k, owned), targets)
    ranked_games = F.sort_array(F.collect_list(F.struct("place", "game")))["game"]
    return users.join(
        popularity_recs.groupBy("user_id").agg(F.count("hit").alias("popularity_hits")),
        "user_id",
    ).join(
        als_recs.groupBy("user_id").agg(
            ranked_games.alias("als_games"), F.count("hit").alias("als_hits")
        ),
        "user_id",
    )


def _with_hits(recommendations: DataFrame, played: DataFrame) -> DataFrame:
    """Add `hit`: 1 where the user played the game, otherwise null."""
    return recommendations.join(
        played.select(*USER_GAME_KEY, F.lit(1).alias("hit")),
        list(USER_GAME_KEY),
        "left",
    )
