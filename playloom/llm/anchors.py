"""Exact prefilter that prunes a corpus's provably unique windows and groups the remaining candidates.

A window's anchor is its minimiser: the substring of half its length whose prefix has the lowest hash. Equal windows
have equal anchors, so a window with a unique anchor is itself unique. Each repeated anchor is assigned a grouping key,
`home`, derived from one of the texts that contain it. Equal windows therefore share a grouping key, as do most
adjacent windows of a repeated passage.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.llm.kernels import (
    sliding_uint64,
    hash_rows,
    lexicographic_argsort,
    run_bounds,
    sliding_min,
)
from playloom.llm.packets import pack, build_records, unpack
from playloom.llm.rows import ROW_KEY
from playloom.operators.joins import join_lookup
from playloom.runtime.scratch import materialise

# Text is scanned in batches of this many windows, so that positions fit in 16 bits.
MAX_WINDOW_BYTES = _WINDOWS_AT_ONCE = 1 << 15
_TEXT_BYTES_PER_BUCKET = 1 << 22
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("row_id", "i8"),
        ("row_hash", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
        ("recurs", "?"),
    ]
)


def find_candidate_runs(texts: DataFrame, length: int, corpus_bytes: int) -> DataFrame:
    """Find the runs of windows [`start`, `stop`) in the binary `text` whose anchor repeats, with their `home` key.

    To avoid skew from anchors that occur in every text, each batch sends only one representative run per anchor to
    that anchor's bucket, and none if the anchor repeated in the previous batch. The remaining runs get their `home`
    from a lookup join afterwards.
    """
    n_buckets = max(math.ceil(corpus_bytes / _TEXT_BYTES_PER_BUCKET), 1)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_anchors = np.zeros(0, np.int64)
        for batch in batches:
            # Among exact duplicates of a text, the copy that is kept must be the representative.
            runs, _, first_idx = _group_runs_by_anchor(
                _extract_runs(batch.sort_by("row_id"), length)
            )
            is_hot = np.isin(runs["anchor"], hot_anchors)
            runs["recurs"] |= is_hot
            is_representative = (first_idx == np.arange(len(runs))) & ~is_hot
            hot_anchors = runs["anchor"][runs["recurs"]]
            bucket = np.where(
                is_representative,
                runs["anchor"] % n_buckets,
                n_buckets + (runs["row_hash"] ^ runs["row_id"]) % n_buckets,
            )
            order = lexicographic_argsort(bucket)
            bounds = run_bounds(bucket.take(order))
            yield pa.record_batch(
                {
                    "bucket": bucket[order[bounds[:-1]]],
                    "data": pack(runs.take(order), bounds),
                }
            )

    def select_candidates(packets: pa.Table) -> pa.Table:
        runs, location_keys, first_idx = _group_runs_by_anchor(
            unpack(packets["data"].to_pylist(), _RUN_DTYPE)
        )
        repeat_idx = np.flatnonzero(runs["recurs"])
        group_keys = (
            location_keys[first_idx[repeat_idx]] >> 32
            if packets["bucket"][0].as_py() < n_buckets
            else pa.nulls(len(repeat_idx), "int64")
        )
        return pa.table(
            {
                name: runs[name][repeat_idx]
                for name in ("anchor", *ROW_KEY, "start", "stop")
            }
            | {"home": group_keys}
        )

    # The choice of representative depends on batch boundaries, so materialise the packets before they are read.
    packets = materialise(texts.mapInArrow(partition_runs, "bucket long, data binary"))
    schema = "anchor long, row_id long, row_hash long, start int, stop int, home long"
    candidates = materialise(
        packets.groupBy("bucket").applyInArrow(select_candidates, schema)
    )
    assigned = candidates.filter("home IS NOT NULL")
    unassigned = candidates.filter("home IS NULL").drop("home")
    group_keys = assigned.groupBy("anchor").agg(F.min("home").alias("home"))
    return assigned.unionByName(join_lookup(unassigned, group_keys, "anchor")).drop(
        "anchor"
    )


def _extract_runs(texts: pa.RecordBatch, length: int) -> np.ndarray:
    """Extract a batch's runs of windows that share an anchor. `recurs` is set if the anchor repeats within the run."""
    data = b"".join(texts["text"].to_pylist())
    sizes = pc.binary_length(texts["text"]).to_numpy()
    ends = sizes.cumsum()
    keys = {name: texts[name].to_numpy() for name in ROW_KEY}
    buffers = []
    for offset in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE):
        anchors, positions, bounds = _find_anchors(
            data[offset : offset + _WINDOWS_AT_ONCE + length - 1], length
        )
        # The texts are concatenated for scanning, so clip each run to the windows of the text containing its anchor.
        rows = np.searchsorted(ends, positions + offset, "right")
        shift = offset - ends[rows] + sizes[rows]
        starts, stops = np.maximum(bounds[:-1] + shift, 0), np.minimum(
            bounds[1:] + shift, sizes[rows] - length + 1
        )
        anchors, rows, starts, stops = (
            column[starts < stops] for column in (anchors, rows, starts, stops)
        )

        group_bounds = run_bounds(anchors, rows)
        first_idx, last_idx = group_bounds[:-1], group_bounds[1:] - 1
        fields = {
            "anchor": anchors[first_idx],
            "start": starts[first_idx],
            "stop": stops[last_idx],
            "recurs": last_idx > first_idx,
        }
        buffers.append(
            build_records(
                fields | {name: key[rows[first_idx]] for name, key in keys.items()},
                _RUN_DTYPE,
            ).tobytes()
        )
    return unpack(buffers, _RUN_DTYPE)


def _find_anchors(
    data: bytes, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash and position, and the bounds of the corresponding runs of windows."""
    width = max(length // 2, 1)
    prefixes = sliding_uint64(data) << 8 * max(8 - width, 0)
    # Pack the hash into the high bits and the position into the low bits, so a sliding min gives the leftmost argmin.
    packed_keys = np.arange(len(data) - width + 1, dtype=np.uint32)
    packed_keys.view("<u2")[1::2] = hash_rows(prefixes[: len(packed_keys)]).view("<u2")[
        3::4
    ]
    min_keys = sliding_min(packed_keys, length - width + 1)
    bounds = run_bounds(min_keys)
    positions = min_keys.take(bounds[:-1]).astype(np.uint16).astype(np.int64)
    words = [
        prefixes.take(positions + offset)
        for offset in (*range(0, width - 8, 8), max(width - 8, 0))
    ]
    return hash_rows(*words).view(np.int64), positions, bounds


def _group_runs_by_anchor(
    runs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort runs by anchor and location key, and flag every run whose anchor repeats.

    Returns the sorted runs, their location keys and, for each run, the index of the first run with the same anchor.
    Exact duplicates of a text have the same location keys, so they do not cause an anchor to count as repeated.
    """
    location_keys = runs["row_hash"] ^ runs["start"]
    order = lexicographic_argsort(runs["anchor"], location_keys)
    runs = runs.take(order)
    location_keys = location_keys.take(order)
    bounds = run_bounds(runs["anchor"])
    is_repeated = np.logical_or.reduceat(runs["recurs"], bounds[:-1]) | (
        location_keys[bounds[:-1]] != location_keys[bounds[1:] - 1]
    )
    runs["recurs"] = np.repeat(is_repeated, np.diff(bounds))
    return runs, location_keys, np.repeat(bounds[:-1], np.diff(bounds))
