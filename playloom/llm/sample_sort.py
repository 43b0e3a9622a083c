"""Sample-sort the records in a table of blocks and return each record's result to its original block."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playloom.llm.packets import iter_rows, pack, build_records, unpack

Fields = dict[str, np.ndarray]

_SAMPLES_PER_BLOCK = 32
_BLOCKS_PER_TASK = 12
_PACKET_SCHEMA = "bucket long, block long, before long, data binary"


@dataclass(frozen=True)
class Ordering:
    """A record type's dtype, sort order and the fields used to compare adjacent records for equality."""

    dtype: np.dtype
    order: Callable[[Fields | np.ndarray], np.ndarray]
    compared: Sequence[str]

    def classify(self, records: Fields | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one record per equivalence class, in sorted order, and each record's class id."""
        order = self.order(records)
        is_class_start = np.zeros(len(order), bool)
        for name in self.compared:
            values = records[name].take(order)
            is_class_start[1:] |= values[1:] != values[:-1]
        classes = np.empty(len(order), np.int32)
        classes[order] = is_class_start.cumsum(dtype=np.int32)
        is_class_start[:1] = True
        return order.compress(is_class_start), classes


def sort_across_blocks(
    blocks: DataFrame,
    n_blocks: int,
    get_fields: Callable[[dict], Fields],
    ordering: Ordering,
    answer: Callable[[np.ndarray, int], np.ndarray],
    finish: Callable[[list[bytes], np.ndarray], np.ndarray],
) -> DataFrame:
    """Sort the records that `get_fields` extracts from each `block` into range buckets and return per-block `values`.

    Each block sends one record per equivalence class, so even a text of one repeated byte overloads no bucket.
    `answer` receives the class ids of a bucket's records, in block order, and the record count of earlier buckets.
    `finish` builds a block's values from the results for its classes and the class id of each of its records.
    """
    sc = blocks.sparkSession.sparkContext
    splitters = sc.broadcast(_sample_splitters(blocks, get_fields, ordering).tobytes())

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            distinct, bounds, classes = _partition_records(
                build_records(get_fields(block), ordering.dtype),
                splitters.value,
                ordering,
            )
            buckets = np.arange(len(bounds) - 1)
            yield _build_packets(
                buckets, np.full(len(buckets), block["block"]), bounds, distinct
            )
            # Pass the block's class ids through to the gather step in a dedicated negative bucket.
            yield _build_packets(
                [-1 - block["block"]],
                [block["block"]],
                np.array([0, len(classes)]),
                classes,
            )

    def sort_bucket(packets: pa.Table) -> pa.Table:
        if packets["bucket"][0].as_py() < 0:
            return packets
        packets = packets.sort_by("block")
        payloads = packets["data"].to_pylist()
        _, classes = ordering.classify(unpack(payloads, ordering.dtype))
        results = answer(classes, sum(packets["before"].to_pylist()))
        bounds = np.cumsum([0, *map(len, payloads)]) // ordering.dtype.itemsize
        return pa.table(
            _build_packets(
                packets["bucket"].to_numpy(),
                packets["block"].to_numpy(),
                bounds,
                results,
            )
        )

    def gather(packets: pa.Table) -> pa.Table:
        classes, *results = packets.sort_by("bucket")["data"].to_pylist()
        return pa.table(
            {
                "block": packets["block"][:1],
                "values": [finish(results, unpack([classes], "i4")).tobytes()],
            }
        )

    n_cores = sc.defaultParallelism
    n_partitions = min(
        n_blocks, n_cores * math.ceil(n_blocks / _BLOCKS_PER_TASK / n_cores)
    )
    scattered = blocks.mapInArrow(scatter, _PACKET_SCHEMA).repartition(
        n_partitions, "bucket"
    )
    bucket_results = (
        scattered.groupBy("bucket")
        .applyInArrow(sort_bucket, _PACKET_SCHEMA)
        .repartition(n_partitions, "block")
    )
    return bucket_results.groupBy("block").applyInArrow(
        gather, "block long, values binary"
    )


def _sample_splitters(
    blocks: DataFrame, get_fields: Callable[[dict], Fields], ordering: Ordering
) -> np.ndarray:
    """Select evenly spaced splitters from a small random sample of every block, giving one bucket per block."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            columns, rng = get_fields(block), np.random.default_rng(block["block"])
            indices = rng.integers(
                len(columns[ordering.compared[0]]), size=_SAMPLES_PER_BLOCK
            )
            sample = build_records(
                {name: column[indices] for name, column in columns.items()},
                ordering.dtype,
            )
            yield pa.record_batch({"data": [sample.tobytes()]})

    samples = unpack(
        (row.data for row in blocks.mapInArrow(sample_blocks, "data binary").collect()),
        ordering.dtype,
    )
    return samples[ordering.order(samples)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]]


def _partition_records(
    records: np.ndarray, splitters: bytes, ordering: Ordering
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct records, the bucket boundaries within them, and each input record's class id."""
    combined = unpack([records.tobytes(), splitters], ordering.dtype)
    representatives, classes = ordering.classify(combined)
    record_classes = classes[: len(records)]
    splitter_classes = classes[len(records) :]
    is_present = np.zeros(len(representatives), bool)
    is_present[record_classes] = True
    running_count = is_present.cumsum(dtype=np.int32)
    bounds = np.concatenate(
        [[0], np.sort(running_count[splitter_classes]), running_count[-1:]]
    )
    return (
        combined.take(representatives[is_present]),
        bounds,
        running_count.take(record_classes) - 1,
    )


def _build_packets(
    buckets: Sequence[int],
    blocks: Sequence[int],
    bounds: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    headers = {"bucket": buckets, "block": blocks, "before": bounds[:-1]}
    columns = {name: pa.array(column, pa.int64()) for name, column in headers.items()}
    return pa.record_batch(columns | {"data": pack(values, bounds)})
