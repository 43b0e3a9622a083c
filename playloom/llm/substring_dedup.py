"""Exact substring deduplication by suffix sorting (based on Lee et al., 2022).

Suffix sorting is expensive per input byte, so two lossless filters run first: they exclude duplicate documents and
windows that cannot repeat. The rest is partitioned into buckets (the `home` column) with no windows in common. Small
buckets are sorted several per task. Oversized buckets are split into blocks and sorted across the cluster, in
sequential batches (the `wave` column) to limit scratch space.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.functions.stats import total
from playloom.llm.anchors import MAX_WINDOW_BYTES, find_candidate_runs
from playloom.llm.difference_cover import (
    TextSize,
    find_repeats_across_blocks,
    find_repeats_in_block,
    window_starts,
)
from playloom.llm.expressions import let, to_utf8
from playloom.llm.packets import iter_rows
from playloom.llm.resources import limit_arrow_batches, run_and_checkpoint
from playloom.llm.rows import ROW_KEY, pack_rows, row_key, unpack_rows, join_on_row_key
from playloom.operators.joins import join_lookup
from playloom.runtime.scratch import materialise, create_scratch_folder, scratch_scope

_POSITION_KEY = [*ROW_KEY, "start"]
_SPAN_SCHEMA = "row_id long, row_hash long, start int, end int"
_BLOCK_SCHEMA = "wave long, block long, text binary, sizes array<int>, row_id array<long>, row_hash array<long>, start array<int>"


@dataclass(frozen=True)
class BatchingConfig:
    """Batch sizes for suffix sorting. These settings do not affect the result.

    A task sorts about `block_bytes` suffixes at a time and needs roughly 150 times that in memory. A bucket larger
    than `home_bytes` is oversized. Each batch (wave) holds about `wave_share` of the corpus, clamped to between
    `min_wave_blocks` and `max_wave_blocks` blocks, and uses up to 20 times its size in scratch space.
    """

    block_bytes: int = 3 << 16
    home_bytes: int = 1 << 21
    wave_share: float = 1 / 12
    min_wave_blocks: int = 64
    max_wave_blocks: int = 16_384

    def waves(self, oversized_bytes: int, corpus_bytes: int) -> int:
        blocks_per_wave = min(
            max(
                corpus_bytes * self.wave_share / self.block_bytes, self.min_wave_blocks
            ),
            self.max_wave_blocks,
        )
        return math.ceil(oversized_bytes / (blocks_per_wave * self.block_bytes))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, batching: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Remove every byte of the UTF-8 text that is part of a `min_bytes`-long substring with an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same document. Occurrences
    may overlap but never cross documents. Returns every row with its `removed_spans` (maximal zero-based [start, end)
    ranges) and the `kept` bytes, which may be cut mid-character. Null and short texts are unchanged. Rows with the
    same id and text are treated as one document, and null ids sort last.
    """
    if not 0 < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    limit_arrow_batches(docs.sparkSession)
    spans_by_doc = run_and_checkpoint(
        docs.sparkSession, lambda: _find_spans_to_remove(docs, min_bytes, batching)
    )
    spans = F.coalesce("spans", F.array().cast(spans_by_doc.schema["spans"].dataType))
    joined = join_on_row_key(
        pack_rows(docs, row_key("doc_id", "text")), spans_by_doc, "left"
    )
    return unpack_rows(
        joined,
        {"removed_spans": spans, "kept": _remove_spans(to_utf8("row.text"), spans)},
    )


def _find_spans_to_remove(
    docs: DataFrame, window_bytes: int, batching: BatchingConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        *row_key("doc_id", "text"), to_utf8("text").alias("text")
    ).where(F.length("text") >= window_bytes)
    hashed_texts = texts.select(
        *ROW_KEY,
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.length("text").alias("end"),
    )
    digests = materialise(hashed_texts)
    canonical_keys = materialise(
        digests.groupBy("digest")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )
    duplicate_doc_spans = digests.join(canonical_keys, ROW_KEY, "left_anti").select(
        *ROW_KEY, F.lit(0).alias("start"), "end"
    )
    corpus_bytes = digests.agg(total("end")).first()[0]

    def find_candidate_spans() -> DataFrame:
        runs = find_candidate_runs(texts, window_bytes, corpus_bytes).join(
            canonical_keys, ROW_KEY, "left_semi"
        )
        runs_by_doc = runs.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "home"))).alias(
                "runs"
            )
        )
        return runs_by_doc.select(
            *ROW_KEY,
            _merge_spans(F.col("runs"), "stop", alike="home").alias("stretches"),
        )

    segments = run_and_checkpoint(
        spark,
        lambda: _extract_segments(
            texts,
            run_and_checkpoint(spark, find_candidate_spans),
            window_bytes,
            batching.block_bytes,
        ),
    )
    spans = _find_repeated_spans(
        segments, window_bytes, batching, corpus_bytes
    ).unionByName(duplicate_doc_spans)
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return spans_by_doc.withColumn("spans", _merge_spans(F.col("spans"), "end"))


def _extract_segments(
    texts: DataFrame, candidate_spans: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Extract the bytes covered by each candidate span's windows, in segments that are small relative to a block."""
    stride = max(block_bytes // 4, 1)

    def split_span(text: Column, span: Column) -> Column:
        def build_segment(start: Column) -> Column:
            size = F.least(span["stop"] - start, F.lit(stride)) + (window_bytes - 1)
            fields = {
                "start": start,
                "home": span["home"],
                "size": size,
                "piece": F.substr(text, start + 1, size),
            }
            return F.struct(*[field.alias(name) for name, field in fields.items()])

        return F.transform(
            F.sequence(span["start"], span["stop"] - 1, F.lit(stride)), build_segment
        )

    segments = let(
        F.col("text"),
        lambda text: F.flatten(
            F.transform("stretches", lambda span: split_span(text, span))
        ),
    )
    return join_on_row_key(texts, candidate_spans).select(*ROW_KEY, F.inline(segments))


def _find_repeated_spans(
    segments: DataFrame, window_bytes: int, batching: BatchingConfig, corpus_bytes: int
) -> DataFrame:
    """Find the repeated windows in the segments and return the document spans they cover."""
    bucket_sizes = materialise(
        segments.groupBy("home").agg(F.sum("size").alias("size"))
    )
    is_oversized = F.col("size") > batching.home_bytes
    total_bytes, oversized_bytes = bucket_sizes.agg(
        total("size"), total(F.when(is_oversized, F.col("size")))
    ).first()

    def find_spans_in_group(table: pa.Table) -> pa.Table:
        block = _build_block(
            _deduplicate_segments(
                table.sort_by(
                    [(name, "ascending") for name in _POSITION_KEY]
                ).to_pylist()
            )
        )
        return pa.table(
            _marks_to_spans(
                block, find_repeats_in_block(block, window_bytes), window_bytes
            )
        )

    def process_small_buckets(bucket_segments: DataFrame) -> DataFrame:
        num_groups = 2 * (total_bytes - oversized_bytes) // batching.block_bytes + 1
        return bucket_segments.groupBy(F.pmod("home", F.lit(num_groups))).applyInArrow(
            find_spans_in_group, _SPAN_SCHEMA
        )

    if not oversized_bytes:
        return process_small_buckets(segments)
    wave = F.pmod("home", F.lit(batching.waves(oversized_bytes, corpus_bytes))).alias(
        "wave"
    )
    oversized_buckets = materialise(
        bucket_sizes.where(is_oversized).select("home", wave)
    )
    blocks = materialise(
        _pack_blocks(
            join_lookup(segments, oversized_buckets, "home"), batching.block_bytes
        )
    )
    return process_small_buckets(
        join_lookup(segments, oversized_buckets, "home", "left_anti")
    ).unionByName(_sort_blocks_in_batches(blocks, window_bytes))


def _pack_blocks(segments: DataFrame, block_bytes: int) -> DataFrame:
    """Pack segments into numbered blocks, keeping each bucket's segments contiguous and in corpus order."""
    sort_keys = ["wave", "home", *_POSITION_KEY]
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative_bytes = 0

        def assign_block_key(segment: dict) -> tuple[int, int, int]:
            nonlocal cumulative_bytes
            cumulative_bytes += segment["size"]
            return segment["range"], segment["wave"], cumulative_bytes // block_bytes

        for block_index, ((partition_id, wave, _), block_segments) in enumerate(
            groupby(_deduplicate_segments(iter_rows(batches)), assign_block_key)
        ):
            block = _build_block(block_segments) | {
                "wave": wave,
                "block": (partition_id << 32) + block_index,
            }
            yield pa.RecordBatch.from_pylist([block], schema)

    partitioned = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return partitioned.withColumn("range", F.spark_partition_id()).mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def _sort_blocks_in_batches(blocks: DataFrame, window_bytes: int) -> DataFrame:
    """Return the repeated spans in the blocks. Each batch's scratch tables are freed before the next batch starts."""
    spark = blocks.sparkSession
    scratch_folder = create_scratch_folder(spark)
    num_bytes = F.sum(F.aggregate("sizes", F.lit(0), lambda acc, size: acc + size))
    for wave, *counts in blocks.groupBy("wave").agg(F.count("*"), num_bytes).collect():
        with scratch_scope():
            repeat_masks = find_repeats_across_blocks(
                blocks.where(F.col("wave") == wave), window_bytes, TextSize(*counts)
            )
            repeat_masks.write.mode("append").parquet(scratch_folder)

    def convert_masks_to_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield _marks_to_spans(
                block, np.frombuffer(block["values"], bool), window_bytes
            )

    repeat_masks = spark.read.schema("block long, values binary").parquet(
        scratch_folder
    )
    return (
        blocks.drop("text")
        .join(repeat_masks.hint("merge"), "block")
        .mapInArrow(convert_masks_to_spans, _SPAN_SCHEMA)
    )


def _deduplicate_segments(segments: Iterable[dict]) -> Iterator[dict]:
    """Drop the duplicate segments produced by duplicate rows. The input must be sorted."""
    return (
        next(duplicates)
        for _, duplicates in groupby(segments, itemgetter(*_POSITION_KEY))
    )


def _build_block(segments: Iterable[dict]) -> dict:
    texts, sizes, *position_columns = zip(
        *map(itemgetter("piece", "size", *_POSITION_KEY), segments)
    )
    return {"text": b"".join(texts), "sizes": sizes} | dict(
        zip(_POSITION_KEY, position_columns)
    )


def _marks_to_spans(
    block: dict, repeat_mask: np.ndarray, window_bytes: int
) -> pa.RecordBatch:
    """Convert each run of repeated windows to a byte span in its source document."""
    # Pad each segment by one position so that runs cannot cross segment boundaries.
    padded_sizes = np.array(block["sizes"]) + 1
    padded_mask = np.zeros(padded_sizes.sum(), bool)
    padded_mask[window_starts(padded_sizes, window_bytes + 1)] = repeat_mask
    run_starts, run_stops = (
        np.flatnonzero(np.diff(padded_mask, prepend=False)).reshape(-1, 2).T
    )
    offsets = padded_sizes.cumsum() - padded_sizes
    segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
    shift = (np.array(block["start"]) - offsets)[segment_indices]
    span_columns = {
        "start": run_starts + shift,
        "end": run_stops + shift + (window_bytes - 1),
    }
    key_columns = {name: np.array(block[name])[segment_indices] for name in ROW_KEY}
    return pa.record_batch(
        key_columns
        | {name: values.astype(np.int32) for name, values in span_columns.items()}
    )


def _merge_spans(spans: Column, end_field: str, alike: str | None = None) -> Column:
    """Merge overlapping or adjacent spans in an array sorted by both start and end.

    If `alike` names a field, spans are merged only when they have the same value for it.
    """

    def is_boundary(index: Column) -> Column:
        previous = F.get(spans, index - 1)
        current = F.get(spans, index)
        has_gap = previous[end_field] < current["start"]
        return F.coalesce(
            has_gap | (previous[alike] != current[alike]) if alike else has_gap,
            F.lit(True),
        )

    first_spans = F.filter(spans, lambda _, index: is_boundary(index))
    last_spans = F.filter(spans, lambda _, index: is_boundary(index + 1))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField(end_field, last[end_field]),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_remaining_bytes(text: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return let(data, concat_remaining_bytes)
