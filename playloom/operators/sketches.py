"""Approximate aggregates from fixed-size sketches, for logs too large for exact distinct counts and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY, is_valid_row
from playloom.functions.stats import sparsity_percent, total

# 2**14 registers give a standard error of 0.8% in at most 16 KB; small sets take only a few bytes per element.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def compute_approx_summary(log: DataFrame) -> DataFrame:
    """Count rows and estimate sparsity and distinct users, games and interactions in one scan, without shuffling rows."""
    # Hash titles first because the sketch ignores empty strings.
    title_hash = F.when(F.col("game").isNotNull(), F.xxhash64("game"))
    summary = log.agg(
        F.count("*").alias("total_rows"),
        F.hll_sketch_estimate(_hll_sketch(F.col("user_id"))).alias("unique_users"),
        F.hll_sketch_estimate(_hll_sketch(title_hash)).alias("unique_games"),
        F.hll_sketch_estimate(
            _hll_sketch(F.when(is_valid_row(), F.xxhash64(*USER_GAME_KEY)))
        ).alias("actual_interactions"),
    )
    sparsity = sparsity_percent(
        F.col("actual_interactions"), F.col("unique_users"), F.col("unique_games")
    )
    return summary.withColumn("sparsity_pct", sparsity)


def build_reach_sketches(log: DataFrame, source: str) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of each game's users, labelled with `source`."""
    sketches = (
        log.filter(is_valid_row())
        .groupBy("game")
        .agg(_hll_sketch(F.col("user_id")).alias("sketch"))
    )
    return sketches.withColumn("source", F.lit(source))


def reach(sketches: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Estimate each game's distinct users per source (`<source>_users`) and overall, from one sketch per source."""
    estimated_users = F.hll_sketch_estimate("sketch")
    return sketches.groupBy("game").agg(
        *(
            total(F.when(F.col("source") == source, estimated_users)).alias(
                f"{source}_users"
            )
            for source in sources
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("all_users"),
    )


def compute_playtime_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute each game's `players` count and the approximate median and upper quantiles of hours played."""
    quantiles = F.percentile_approx(
        "hours", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return pairs.groupBy("game").agg(
        F.count("*").alias("players"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _hll_sketch(column: Column) -> Column:
    return F.hll_sketch_agg(column, SKETCH_BITS)
