"""Ranking and row numbering that avoid sorting an entire table or group in a single task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.runtime.scratch import materialise

Order = Sequence[Column | str]


def get_top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top k rows with a 1-based `place`. Each task keeps a size-k heap, so the window gets only k rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top k rows per group with a 1-based `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def with_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers. `order_by` must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the size of the preceding partitions.
    """
    # The low 33 bits of monotonically_increasing_id are the row's position in its partition.
    position = F.monotonically_increasing_id() % (1 << 33)
    partitioned = materialise(
        _range_partition_and_sort(df, order_by).withColumn(output_col, position)
    )
    return partitioned.withColumn(
        output_col,
        F.col(output_col) + _compute_partition_offset(partitioned, F.count("*")),
    ).drop("_range")


def with_running_count(
    df: DataFrame, order_by: Order, condition: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running count of the rows matching `condition`. `order_by` must have no ties."""
    return with_running_total(
        df, order_by, F.when(condition, 1).otherwise(0), output_col
    )


def with_running_total(
    df: DataFrame, order_by: Order, amount: Column, output_col: str
) -> DataFrame:
    """Add an inclusive cumulative sum of `amount`, a non-negative integer. `order_by` must have no ties.

    Rows are shuffled once into sorted range partitions and summed batch by batch; a window would add another shuffle.
    """

    def compute_cumulative_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            amounts = batch[output_col].to_numpy()
            yield batch.set_column(
                batch.schema.get_field_index(output_col),
                output_col,
                pa.array(running_total + amounts.cumsum()),
            )
            running_total += amounts.sum()

    partitioned = _range_partition_and_sort(df, order_by).withColumn(
        output_col, F.coalesce(amount, F.lit(0)).cast("long")
    )
    partitioned = materialise(
        partitioned.mapInArrow(compute_cumulative_sum, partitioned.schema)
    )
    return partitioned.withColumn(
        output_col,
        F.col(output_col) + _compute_partition_offset(partitioned, F.max(output_col)),
    ).drop("_range")


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )


def _compute_partition_offset(partitioned: DataFrame, total_expr: Column) -> Column:
    """Return the sum of `total_expr` over all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(partitioned.groupBy("_range").agg(total_expr).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )
