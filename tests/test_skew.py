"""Tests for operators that avoid processing a hot key or an entire table in a single task."""

import random

import pytest
from pyspark.sql import functions as F

from playloom.operators.co_play import block_pairs
from playloom.operators.joins import Lookup, join_lookup, join_lookups
from playloom.operators.ordering import (
    with_row_number,
    with_running_count,
    get_top_k_per_group,
)
from playloom.runtime.scratch import materialise
from tests.compare import assert_same_rows
from tests.frames import make_df, get_physical_plan


@pytest.fixture
def uncoalesced(no_broadcast):
    """Return a session with AQE partition coalescing disabled to simulate a large dataset."""
    no_broadcast.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return no_broadcast


def make_skewed_df(spark):
    return spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    )


def test_lookup_is_broadcast_only_below_size_threshold(no_broadcast):
    no_broadcast.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    skewed_df = make_skewed_df(no_broadcast)
    small_df, large_df = (
        no_broadcast.range(size).toDF("key") for size in (100, 100_000)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed_df, small_df, "key")
    )
    assert "SortMergeJoin" in get_physical_plan(join_lookup(skewed_df, large_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, how):
    skewed_df = make_skewed_df(no_broadcast)
    lookup_df = no_broadcast.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("label")
    )
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(uncoalesced):
    joined_df = join_lookup(
        make_skewed_df(uncoalesced), uncoalesced.range(500).toDF("key"), "key"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500


def test_join_lookups_reuses_materialised_inputs(no_broadcast):
    skewed_df = materialise(make_skewed_df(no_broadcast))
    keys_df = materialise(no_broadcast.range(500).toDF("key"))
    joined_df = join_lookups(
        skewed_df, Lookup(keys_df, "key"), Lookup(keys_df.toDF("id"), "id", "left_anti")
    )
    assert {*skewed_df.inputFiles(), *keys_df.inputFiles()} <= set(
        joined_df.inputFiles()
    ) and joined_df.count() == 5500


def test_block_pairs_distributes_large_library_across_partitions(uncoalesced):
    library_df = uncoalesced.range(100).selectExpr(
        "1 AS user_id", "id AS block", "array(0) AS slots", "99 - id AS later"
    )
    partition_sizes = [
        size
        for _, size in block_pairs(library_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 5050 and max(partition_sizes) < 1500


def test_row_numbers_are_consecutive_across_range_partitions(uncoalesced):
    skewed_df = make_skewed_df(uncoalesced)
    numbered_df = with_row_number(
        skewed_df, [F.desc("key"), F.col("id").cast("string")], "position"
    )
    sorted_rows = sorted(skewed_df.collect(), key=lambda row: (-row.key, str(row.id)))
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows)]
    )


def test_row_number_handles_more_partitions_than_rows(uncoalesced):
    assert_same_rows(
        with_row_number(uncoalesced.range(3), [F.desc("id")], "position"),
        [(2, 0), (1, 1), (0, 2)],
    )


def test_running_count_accumulates_across_range_partitions(uncoalesced):
    flags = random.Random(1).choices([True, False, False], k=500)
    counts_df = with_running_count(
        make_df(uncoalesced, enumerate(flags), "id int, flag boolean"),
        ["id"],
        F.col("flag"),
        "seen",
    )
    assert_same_rows(
        counts_df,
        [(index, flag, sum(flags[: index + 1])) for index, flag in enumerate(flags)],
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        get_top_k_per_group(make_skewed_df(spark), ["key"], ["id"], 5)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
