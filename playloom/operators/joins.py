"""Skew-aware joins between a large table and lookup tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from playloom.runtime.estimates import estimate_plan
from playloom.runtime.scratch import materialise


class Lookup(NamedTuple):
    """A lookup table with few rows per join key (`on`). `how` is inner, left, left_semi or left_anti.

    `head` is the maximum number of keys to broadcast when the full table is too large to broadcast.
    """

    table: DataFrame
    on: str | Sequence[str]
    how: str = "inner"
    head: int = 0


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join `rows` to a single lookup table. See `join_lookups`."""
    return join_lookups(rows, Lookup(lookup_df, on, how), skewed=skewed)


def join_lookups(rows: DataFrame, *lookups: Lookup, skewed: bool = True) -> DataFrame:
    """Join `rows` to each lookup in order, without sending all of a hot key's rows to one task.

    Lookups within the broadcast threshold are broadcast. Larger ones use a shuffle join, with hot keys salted unless
    `skewed=False`. Key frequencies are computed on `rows` before any join, so no join is recomputed. Inputs that
    are read twice are materialised first, unless they are already plain table scans.

    A large lookup with a `head` uses a broadcast join for the most frequent keys and a shuffle join for the rest.
    Earlier joins are then evaluated separately for each of the two branches.
    """
    checked_lookups = [_check_broadcastable(lookup.table) for lookup in lookups]
    if (
        skewed
        and not all(can_broadcast for _, can_broadcast in checked_lookups)
        and not estimate_plan(rows).only_scans
    ):
        rows = materialise(rows)
    joined_df = rows
    for (_, on, how, head), (lookup_df, can_broadcast) in zip(lookups, checked_lookups):
        keys = [on] if isinstance(on, str) else list(on)
        input_keys = [key for key in keys if key in rows.columns]
        if can_broadcast or not skewed:
            joined_df = joined_df.join(
                F.broadcast(lookup_df) if can_broadcast else lookup_df, keys, how
            )
        elif head >= _get_shuffle_partitions(rows):
            # Broadcasting this many keys covers every hot key, so the remaining rows need no salting.
            joined_df = _partial_broadcast_join(
                joined_df,
                lookup_df,
                keys,
                how,
                _find_most_frequent_keys(rows, input_keys, head),
            )
        else:
            joined_df = _salted_join(
                joined_df, lookup_df, keys, how, _find_hot_keys(rows, input_keys)
            )
    return joined_df


def _check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table and whether it can be broadcast. A derived table may be materialised to get its actual size."""
    estimate = estimate_plan(df)
    if estimate.fits_broadcast or estimate.only_scans:
        return df, estimate.fits_broadcast
    df = materialise(df)
    return df, estimate_plan(df).fits_broadcast


def _partial_broadcast_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    top_keys: DataFrame,
) -> DataFrame:
    def filter_by_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(F.broadcast(top_keys), top_keys.columns, join_type)

    broadcast_result = filter_by_keys(rows, "left_semi").join(
        F.broadcast(filter_by_keys(lookup_df, "left_semi")), keys, how
    )
    return broadcast_result.union(
        filter_by_keys(rows, "left_anti").join(lookup_df, keys, how)
    )


def _find_most_frequent_keys(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return materialise(
        key_counts.orderBy(F.desc("_rows"), *keys).limit(limit).select(*keys)
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    if hot_keys.isEmpty():
        return rows.join(lookup_df, keys, how)

    # Salts must be deterministic across task retries. Hash only integers and strings, as floating-point sums can vary.
    hash_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df, replicated_df = (
        df.join(F.broadcast(hot_keys), hot_keys.drop("_salts").columns, "left")
        for df in (rows, lookup_df)
    )
    salted_df = salted_df.select(
        *rows.columns, F.pmod(F.xxhash64(*hash_cols), num_salts).alias("_salt")
    )
    replicated_df = replicated_df.select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition. There are fewer such keys than partitions."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_partition = key_counts.agg(
        F.sum("_rows")
    ).scalar() / _get_shuffle_partitions(rows)
    num_salts = F.least(F.ceil(8 * F.col("_rows") / rows_per_partition), F.col("_rows"))
    return materialise(
        key_counts.filter(F.col("_rows") > rows_per_partition).select(
            *keys, num_salts.alias("_salts")
        )
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
