"""Similarity digests built from a text's statistically improbable features (based on Roussev, 2010).

Each 64-byte window is ranked by how rare its entropy is in the corpus. A window is selected as a feature if it is the
rarest in enough neighbourhoods. Selection is local, so an edit affects only nearby features. The features are inserted
into a sequence of small Bloom filters, and similarity is measured by the bit overlap between two texts' filters.
"""

import base64
import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.arrays import to_lists
from playloom.llm.expressions import empty_if_null, to_utf8
from playloom.llm.kernels import run_bounds, sliding_min
from playloom.llm.resources import limit_arrow_batches

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
FEATURES_PER_FILTER = 160
FILTER_BITS = 2048
BITS_PER_FEATURE = 5

_NEIGHBOURHOOD = 64
_MIN_POPULARITY = 16
# Windows below this entropy class are mostly padding and are selected only as a last resort.
_MIN_USEFUL_CLASS = 100
_WINDOWS_PER_BATCH = 4096
_CHANCE_DEVIATIONS = 4

# A window's entropy is log2(64) - sum(c * log2(c)) / 64 over its byte counts c. Fixed-point terms keep the sum exact.
_COUNT_TERMS = np.round(
    [2**14 * count * math.log2(count or 1) for count in range(WINDOW_BYTES + 1)]
).astype(np.int64)
_TERM_STEPS = np.diff(_COUNT_TERMS)
_BIT_SHIFTS = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
    FILTER_BITS.bit_length() - 1
)


@dataclass(frozen=True)
class Rarity:
    """Rarity rank of each entropy class (0 is rarest). Digests compare reliably only if built with the same ranks."""

    ranks: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Rarity":
        """Rank entropy classes by their frequency across all windows in the corpus. Each task returns one histogram."""
        limit_arrow_batches(docs.sparkSession)

        def build_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ENTROPY_CLASSES, np.int64)
            for batch in batches:
                for text in batch[0].to_pylist():
                    counts += np.bincount(
                        entropy_classes(text), minlength=ENTROPY_CLASSES
                    )
            yield pa.record_batch(
                {"entropy": np.flatnonzero(counts), "windows": counts[counts > 0]}
            )

        histograms = docs.select(to_utf8("text")).mapInArrow(
            build_histogram, "entropy long, windows long"
        )
        totals = dict(histograms.groupBy("entropy").sum("windows").collect())
        rarest_first = sorted(
            range(ENTROPY_CLASSES),
            key=lambda entropy: (
                entropy < _MIN_USEFUL_CLASS,
                totals.get(entropy, 0),
                -entropy,
            ),
        )
        return cls(np.argsort(rarest_first))


def with_fingerprints(
    df: DataFrame, rarity: Rarity, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add base64 digests of whole texts. `columns` maps output to input columns (default: `fingerprint` to `text`).

    Identical texts get identical digests, computed once per batch. Null or empty text gets an empty digest, and text
    shorter than a window is treated as a single feature. Rows are processed independently, without a shuffle.
    """
    columns = columns or {"fingerprint": "text"}
    limit_arrow_batches(df.sparkSession)

    @F.arrow_udf("array<string>")
    def compute_digests(text_lists: pa.Array) -> pa.Array:
        texts = text_lists.flatten().to_pylist()
        digest_by_text = {text: digest(text, rarity) for text in set(texts)}
        return to_lists(
            pa.array([digest_by_text[text] for text in texts], pa.string()),
            np.full(len(text_lists), len(columns)),
        )

    digests = compute_digests(F.array(*map(to_utf8, columns.values())))
    return df.withColumns({name: digests[i] for i, name in enumerate(columns)})


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of set bits that two digests share, corrected for chance: 1 if equal, 0 if unrelated."""

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            map(digest_similarity, left_digests.to_pylist(), right_digests.to_pylist()),
            pa.float64(),
        )

    return compare(empty_if_null(fingerprint), empty_if_null(other))


def entropy_classes(text: bytes) -> np.ndarray:
    """Return the entropy class of each window, from 0 (one repeated byte) to 1000 (all bytes distinct)."""
    classes = [np.zeros(0, np.int16)]
    for start in range(0, len(text) - WINDOW_BYTES + 1, _WINDOWS_PER_BATCH):
        chunk = text[start : start + _WINDOWS_PER_BATCH + WINDOW_BYTES - 1]
        pad_width = WINDOW_BYTES - 1
        # Pad with 0xFF, which never occurs in UTF-8.
        shifted = np.ndarray(
            (2 * pad_width + 1, len(chunk)),
            np.uint8,
            b"\xff" * pad_width + chunk + b"\xff" * pad_width,
            0,
            (1, 1),
        )
        matches = np.equal(shifted, shifted[pad_width], order="C").view(np.uint8)
        deltas = _TERM_STEPS.take(np.add.reduce(matches[:pad_width], dtype=np.uint8))
        deltas[WINDOW_BYTES:] -= _TERM_STEPS.take(
            np.add.reduce(matches[pad_width + 1 :], dtype=np.uint8)[:-WINDOW_BYTES]
        )
        redundancy = (
            deltas.cumsum()[pad_width:] * (ENTROPY_CLASSES - 1) // _COUNT_TERMS[-1]
        )
        classes.append(np.maximum(ENTROPY_CLASSES - 1 - redundancy.astype(np.int16), 0))
    return np.concatenate(classes)


def feature_starts(text: bytes, rarity: Rarity) -> list[int]:
    """Return the offsets of the windows that are rarest in enough neighbourhoods (leftmost on ties). Never empty."""
    classes = entropy_classes(text)
    if not len(classes):
        return [0]
    pad_width = _NEIGHBOURHOOD - 1
    keys = np.full(len(classes) + 2 * pad_width, ENTROPY_CLASSES << 32)
    keys[pad_width:-pad_width] = (rarity.ranks.take(classes) << 32) + np.arange(
        len(classes)
    )
    min_keys = sliding_min(keys, _NEIGHBOURHOOD)
    bounds = run_bounds(min_keys)
    return (
        min_keys[bounds[:-1][bounds[1:] - bounds[:-1] >= _MIN_POPULARITY]]
        .astype(np.uint32)
        .tolist()
    )


def digest(text: bytes, rarity: Rarity) -> str:
    if not text:
        return ""
    features = dict.fromkeys(
        [text[start : start + WINDOW_BYTES] for start in feature_starts(text, rarity)]
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, features), np.uint64)[:, None]
    filters = np.zeros(
        (math.ceil(len(hashes) / FEATURES_PER_FILTER), FILTER_BITS), bool
    )
    filters[
        np.arange(len(hashes))[:, None] // FEATURES_PER_FILTER,
        (hashes >> _BIT_SHIFTS) & (FILTER_BITS - 1),
    ] = True
    return base64.b64encode(np.packbits(filters)).decode()


def digest_similarity(left: str, right: str) -> float:
    """Score two digests using each filter's two best matches, since an insertion shifts features across filters."""
    if left == right:
        return 1.0
    filter_lists = _decode_bloom_filters(left), _decode_bloom_filters(right)
    shared_bits = sum(
        min(
            bits.bit_count(),
            sum(
                heapq.nlargest(
                    2, [_estimate_shared_bits(bits, other) for other in other_filters]
                )
            ),
        )
        for filters, other_filters in (filter_lists, filter_lists[::-1])
        for bits in filters
    )
    return shared_bits / sum(
        bits.bit_count() for filters in filter_lists for bits in filters
    )


def _decode_bloom_filters(fingerprint: str) -> list[int]:
    raw = base64.b64decode(fingerprint)
    size = FILTER_BITS // 8
    return [
        int.from_bytes(raw[start : start + size]) for start in range(0, len(raw), size)
    ]


def _estimate_shared_bits(left: int, right: int) -> float:
    """Estimate the number of bits set by features common to both filters, or 0 if the overlap could be chance."""
    left_count = left.bit_count()
    right_count = right.bit_count()
    overlap = (left & right).bit_count()
    expected_overlap = left_count * right_count / FILTER_BITS
    stddev = math.sqrt(
        expected_overlap
        * (1 - left_count / FILTER_BITS)
        * (1 - right_count / FILTER_BITS)
    )
    if overlap < max(BITS_PER_FEATURE, expected_overlap + _CHANCE_DEVIATIONS * stddev):
        return 0.0
    return (
        (overlap - expected_overlap)
        * FILTER_BITS
        / (FILTER_BITS - left_count - right_count + overlap)
    )
