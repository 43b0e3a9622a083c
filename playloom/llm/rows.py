"""Helpers for computing results on narrow tables and joining them back to input rows of any schema.

Rows are keyed by id and content hash, so rows with null or duplicate ids can still be distinguished.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_hash"]

_NULL_ID_SENTINEL = (1 << 63) - 1


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the two ROW_KEY columns, which are never null and sort in id order with null ids last."""
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_SENTINEL))
    null_flags = [F.isnull(name) for name in (id_column, *content_columns)]
    return [
        row_id.alias("row_id"),
        F.xxhash64(*null_flags, *content_columns).alias("row_hash"),
    ]


def pack_rows(df: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Select the ROW_KEY columns and nest all input columns in a `row` struct to avoid name collisions."""
    return df.select(*key, F.struct("*").alias("row"))


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ROW_KEY at any input size. Results grow with the corpus, so they are never broadcast."""
    return df.join(results.hint("merge"), ROW_KEY, how)


def unpack_rows(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `row` struct and add the result columns, replacing any columns with the same name."""
    columns = {
        name.lower(): (name, F.col("row")[name])
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: (name, result) for name, result in (results or {}).items()}
    # Apply the final names last so a result expression cannot accidentally resolve to one of the caller's columns.
    projected = df.select(
        *[column.alias(f"column_{i}") for i, (_, column) in enumerate(columns.values())]
    )
    return projected.toDF(*[name for name, _ in columns.values()])


def bounded_sample(
    df: DataFrame, size: int, by: Sequence[Column | str], total_rows: int | None = None
) -> DataFrame:
    """Sample at most `size` rows, selected and ordered by a hash of `by` so that partitioning has no effect."""
    total_rows = df.count() if total_rows is None else total_rows
    sample_hash = F.xxhash64(*by, F.lit("sample"))
    # Pre-filter so that each partition does not contribute `size` candidate rows.
    return (
        df.filter(F.pmod(sample_hash, F.lit(max(total_rows, 1))) < 2 * size + 16)
        .orderBy(sample_hash)
        .limit(size)
    )
