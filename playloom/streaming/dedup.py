"""Streaming deduplication that tolerates heavily skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each value of `keys`, however late its duplicates arrive.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every duplicate to the task that owns the
    key. To limit skew, each Arrow batch (thousands of rows) is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `record_id`."""
    return deduplicate_stream(feed, ["record_id"])
