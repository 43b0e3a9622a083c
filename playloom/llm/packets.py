"""Pack small fixed-size records into arrays for shuffling, avoiding the overhead of one Spark row per record."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa


def build_records(fields: Mapping[str, np.ndarray], dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise the records between each pair of consecutive bounds into one binary value."""
    offsets = (bounds * records.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
    )


def unpack(packets: Iterable[bytes], dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(packets), dtype)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
