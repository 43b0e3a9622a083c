"""Aggregate a large table by high-cardinality keys while keeping task sizes bounded."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.runtime.estimates import estimate_plan

_ROWS_PER_TASK = 500_000
# Above this many partitions a shuffle buffers and sorts its rows, so let tasks grow to _MOST_ROWS_PER_TASK first.
_STREAMED_PARTITIONS = 200
_MOST_ROWS_PER_TASK = 3_000_000
_SLOTS = 16_384


def aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    together: Sequence[str] = (),
) -> DataFrame:
    """Group by `keys` and apply `agg_exprs`, or return the distinct keys if no expressions are given.

    With nearly unique keys, map-side aggregation saves little but holds a task's entire input in a hash table. A
    large table is therefore counted, repartitioned and only then aggregated. Rows are counted per hash bucket to
    detect skew: only buckets with a hot key are aggregated before the shuffle, so no task receives all of its rows.

    `together` is a subset of `keys`. For large tables, groups that share those values are placed in one partition.
    """

    def group_by_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )

    if rows.isStreaming or estimate_plan(rows.select(*keys)).fits_broadcast:
        return group_by_keys(rows)
    partition_keys = together or keys
    bucket = F.pmod(F.xxhash64(*partition_keys), _SLOTS)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    num_partitions = estimate_partitions(rows.sparkSession, sum(bucket_sizes.values()))
    mean_size = sum(bucket_sizes.values()) / _SLOTS
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > mean_size + _ROWS_PER_TASK / 10
    ]
    if not skewed_buckets:
        return group_by_keys(rows.repartition(num_partitions, *partition_keys))
    unskewed_df = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *partition_keys
    )
    skewed_groups = group_by_keys(rows.filter(bucket.isin(skewed_buckets)))
    return group_by_keys(unskewed_df).union(
        skewed_groups.repartition(num_partitions, *together)
        if together
        else skewed_groups
    )


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a row count, as a multiple of the shuffle partitions or default parallelism."""
    parallelism = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    target_waves = min(
        ceil(rows / _ROWS_PER_TASK / parallelism), _STREAMED_PARTITIONS // parallelism
    )
    return parallelism * max(
        1, target_waves, ceil(rows / _MOST_ROWS_PER_TASK / parallelism)
    )
