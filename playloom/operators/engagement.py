"""Engagement metrics per game and per user, computed from the user-game interaction matrix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.log import is_purchase, is_valid_row, play_hours
from playloom.functions.stats import (
    BAND_WIDTH,
    floor_to_band,
    null_if_zero,
    percent,
    sparsity_percent,
    total,
)
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import with_row_number
from playloom.runtime.scratch import materialise


def game_metrics(interactions: DataFrame) -> DataFrame:
    """Compute eleven purchase and play metrics per game in one aggregation. Zero counts are returned as null."""
    return interactions.groupBy("game").agg(
        null_if_zero(F.sum("purchases")).cast("double").alias("total_purchase"),
        _count_users_where(F.col("played")).alias("total_play_instance"),
        F.sum("hours").alias("total_play_hours"),
        F.avg("hours").alias("avg_playtime_per_user"),
        F.max("hours").alias("max_playtime_per_user"),
        F.min("hours").alias("min_playtime_per_user"),
        _count_users_where(F.col("purchases") == 1).alias("purchased_once_by_users"),
        _count_users_where(F.col("purchases") == 2).alias("purchased_twice_by_users"),
        _count_users_where(~F.col("played")).alias("purchase_not_played"),
        _count_users_where(F.col("played") & (F.col("purchases") > 0)).alias(
            "purchased_and_played"
        ),
        _count_users_where(F.col("purchases") == 0).alias("played_not_purchased"),
    )


def user_metrics(interactions: DataFrame, band_width: int = BAND_WIDTH) -> DataFrame:
    """Compute library size and its bin, purchases, games played and hours per user. Zero counts become null."""
    return interactions.groupBy("user_id").agg(
        F.count("*").alias("num_games_interacted"),
        floor_to_band(F.count("*"), band_width).alias("binned_games"),
        null_if_zero(F.sum("purchases")).cast("double").alias("user_total_purchases"),
        null_if_zero(F.count_if("played")).alias("user_play_instances"),
        F.sum("hours").alias("user_total_play_hours"),
    )


def user_totals(raw_log: DataFrame) -> DataFrame:
    """Compute total purchases and hours per user from the raw log, without building the interaction matrix."""
    return (
        raw_log.filter(is_valid_row())
        .groupBy("user_id")
        .agg(
            null_if_zero(F.count_if(is_purchase())).alias("user_total_purchases"),
            F.sum(play_hours()).alias("user_total_play_hours"),
        )
    )


def unplayed_purchases(interactions: DataFrame) -> DataFrame:
    """Return user-game pairs that were purchased but never played, with the number of such users per game."""
    unplayed_df = interactions.filter(~F.col("played")).select(
        "user_id", "game", "purchases"
    )
    return _with_game_row_count(unplayed_df, "purchase_not_played")


def plays_without_purchase(interactions: DataFrame) -> DataFrame:
    """Return user-game pairs that were played but never purchased, with the number of such users per game."""
    unpurchased_df = interactions.filter(F.col("purchases") == 0).select(
        "user_id", "game", "hours"
    )
    return _with_game_row_count(unpurchased_df, "played_not_purchased")


def distinct_count(raw_log: DataFrame, key: str) -> Column:
    """Return a scalar subquery counting distinct users or games in the raw log, including invalid rows."""
    return raw_log.agg(F.count_distinct(key)).scalar()


def user_bins(user_stats: DataFrame, total_users: Column) -> DataFrame:
    """Count users per library-size bin, with each count as a percentage of `total_users` in the raw log."""
    bins = user_stats.groupBy("binned_games").agg(F.count("*").alias("user_count"))
    return bins.withColumn("percentage", percent(F.col("user_count"), total_users))


def headline_figures(
    user_stats: DataFrame, total_users: Column, total_games: Column
) -> DataFrame:
    """Return one summary row of totals, library sizes and matrix sparsity over all users and games in the raw log."""
    metrics = user_stats.agg(
        total("user_total_purchases").alias("total_purchases"),
        F.sum("user_total_play_hours").alias("total_play_hours"),
        total("num_games_interacted").alias("actual_interactions"),
        F.avg("num_games_interacted").alias("avg_games_per_user"),
        F.max("num_games_interacted").alias("max_games_per_user"),
        F.min("num_games_interacted").alias("min_games_per_user"),
    )
    summary = metrics.withColumns(
        {"unique_users": total_users, "unique_games": total_games}
    )
    sparsity = sparsity_percent(
        *map(F.col, ["actual_interactions", "unique_users", "unique_games"])
    )
    return summary.withColumn("sparsity_pct", sparsity)


def buyer_concentration(raw_log: DataFrame) -> DataFrame:
    """Compute purchases, hours and their cumulative shares per user percentile, ranked by purchases descending."""
    user_stats = user_totals(raw_log).toDF("user_id", "purchases", "hours").fillna(0)
    ranked_df = with_row_number(
        user_stats, [F.desc("purchases"), "user_id"], "position"
    )
    percentiles = (
        ranked_df.withColumn("everyone", F.lit(ranked_df.count()))
        .groupBy(F.expr("int(100 * position div everyone) + 1").alias("percentile"))
        .agg(
            F.count("*").alias("users"),
            F.sum("purchases").alias("purchases"),
            F.sum("hours").alias("hours"),
        )
    )
    # Unpartitioned windows are safe here because there are at most 100 rows.
    running = Window.orderBy("percentile")
    unbounded = running.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return percentiles.withColumns(
        {
            "cumulative_purchase_pct": percent(
                F.sum("purchases").over(running), F.sum("purchases").over(unbounded)
            ),
            "cumulative_hours_pct": percent(
                F.sum("hours").over(running), F.sum("hours").over(unbounded)
            ),
        }
    )


def _count_users_where(condition: Column) -> Column:
    return null_if_zero(F.count_if(condition))


def _with_game_row_count(df: DataFrame, name: str) -> DataFrame:
    stored_df = materialise(df)
    return join_lookup(
        stored_df, stored_df.groupBy("game").agg(F.count("*").alias(name)), "game"
    ).select(*df.columns, name)
