"""Suffix sorting by the difference cover modulo 3, or DC3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the sample, the triples at positions 1 and 2 modulo 3, and use their 1-based ranks as lexicographic names.
2. The names form a text two thirds as long. Sort its suffixes recursively to rank the sample.
3. Merge in the remaining suffixes. Any two suffixes both reach sample positions within two symbols.
4. Equal windows are now adjacent. Compare each with its neighbour using a 64-bit hash stored in the suffix record,
   giving a false match probability of 1 in 2 ** 64 per window, regardless of corpus size.

Suffixes only need to be sorted by their first window, and each level triples the span of a symbol, so the recursion
stops once a triple spans a window. For a multi-block text, each step runs as a distributed sample sort and is
checkpointed in the shared directory. A single-block text goes through the same steps without a shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playloom.llm.kernels import lexicographic_argsort, window_hashes
from playloom.llm.packets import unpack
from playloom.llm.resources import run_and_checkpoint
from playloom.llm.sample_sort import Fields, Ordering, sort_across_blocks

# First-level symbols are four bytes each. A block is read as four symbol strings, one per byte alignment.
_SYMBOL_BYTES = 4
_TRIPLE_FIELDS = ("first", "second", "third")
_SUFFIX_FIELDS = ("first", "second", "rank_1", "rank_2")


@dataclass(frozen=True)
class TextSize:
    """The size of a text, which determines the bucket count and the record width."""

    n_blocks: int
    n_symbols: int

    @property
    def name_type(self) -> str:
        return "u4" if self.n_symbols < 1 << 31 else "u8"

    @property
    def triples(self) -> Ordering:
        return Ordering(
            np.dtype([(name, self.name_type) for name in _TRIPLE_FIELDS]),
            _triple_order,
            _TRIPLE_FIELDS,
        )

    @property
    def suffixes(self) -> Ordering:
        dtype = np.dtype(
            [*((name, self.name_type) for name in _SUFFIX_FIELDS), ("residue", "u1")]
        )
        return Ordering(dtype, _merged_order, dtype.names)

    @property
    def windows(self) -> Ordering:
        return Ordering(
            np.dtype([*self.suffixes.dtype.descr, ("prefix", "u8")]),
            _merged_order,
            ["prefix"],
        )


def find_repeats_across_blocks(
    blocks: DataFrame, length: int, text_size: TextSize
) -> DataFrame:
    """Find windows of `length` bytes that have an earlier occurrence, in a lower `block` or within the same one.

    A block's `text` is a concatenation of segments with the given `sizes`, each at least one window long. Windows
    never cross segments. Returns `values` for each block: one byte per window, in order, set to 1 for a repeat.
    """
    texts = blocks.select("block", "text", "sizes")
    depth = math.ceil(length / _SYMBOL_BYTES)
    return sort_across_blocks(
        _with_sample_ranks(
            texts, lambda block: _byte_symbols(block["text"]), depth, text_size
        ),
        text_size.n_blocks,
        lambda block: _build_window_records(
            block, unpack([block["ranks"]], text_size.name_type), length
        ),
        text_size.windows,
        answer=lambda class_ids, _: _is_repeat(class_ids),
        finish=lambda responses, class_ids: unpack(responses, "?").take(class_ids)
        | _is_repeat(class_ids),
    )


def find_repeats_in_block(block: dict, length: int) -> np.ndarray:
    """Compute the result of `find_repeats_across_blocks` locally, for a block that shares no window with others."""
    text_size = TextSize(1, len(block["text"]))

    def dense_rank(ordering: Ordering, records: Fields) -> np.ndarray:
        return ordering.classify(records)[1] + 1

    def compute_sample_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
        triple_ranks = dense_rank(text_size.triples, _sampled_triples(symbols))
        depth = math.ceil(depth / 3)
        if depth <= 3:
            return dense_rank(text_size.triples, _all_triples(triple_ranks))
        return dense_rank(
            text_size.suffixes,
            _build_suffix_records(
                triple_ranks, compute_sample_ranks(triple_ranks, depth)
            ),
        )

    ranks = compute_sample_ranks(
        _byte_symbols(block["text"]), math.ceil(length / _SYMBOL_BYTES)
    )
    return _is_repeat(
        text_size.windows.classify(_build_window_records(block, ranks, length))[1]
    )


def compute_suffix_ranks(
    blocks: DataFrame, depth: int, text_size: TextSize
) -> DataFrame:
    """Rank all suffixes of the lexicographic names in the blocks' `values` by their first `depth` symbols."""

    def unpack_symbols(block: dict) -> np.ndarray:
        return unpack([block["values"]], text_size.name_type)

    def build_suffixes(block: dict) -> Fields:
        return _build_suffix_records(
            unpack_symbols(block), unpack([block["ranks"]], text_size.name_type)
        )

    if depth <= 3:
        return _rank_records(
            blocks,
            lambda block: _all_triples(unpack_symbols(block)),
            text_size.triples,
            text_size,
        )
    return _rank_records(
        _with_sample_ranks(blocks, unpack_symbols, depth, text_size),
        build_suffixes,
        text_size.suffixes,
        text_size,
    )


def window_starts(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return the offsets in the concatenated segments at which a whole window fits within one segment."""
    window_counts = sizes - (length - 1)
    return np.arange(window_counts.sum()) + np.repeat(
        np.arange(len(sizes)) * (length - 1), window_counts
    )


def _with_sample_ranks(
    blocks: DataFrame,
    get_symbols: Callable[[dict], np.ndarray],
    depth: int,
    text_size: TextSize,
) -> DataFrame:
    """Add `ranks` to each block: the ranks of its suffixes at 1 modulo 3, followed by those at 2 modulo 3."""
    spark = blocks.sparkSession

    def rank_triples() -> DataFrame:
        return _rank_records(
            blocks,
            lambda block: _sampled_triples(get_symbols(block)),
            text_size.triples,
            text_size,
        )

    ranks = run_and_checkpoint(
        spark,
        lambda: compute_suffix_ranks(
            run_and_checkpoint(spark, rank_triples), math.ceil(depth / 3), text_size
        ),
    )
    # Force a sort-merge join: with so few rows the table may look small enough to broadcast, but each holds megabytes.
    return blocks.join(ranks.toDF("block", "ranks").hint("merge"), "block")


def _rank_records(
    blocks: DataFrame,
    get_fields: Callable[[dict], Fields],
    ordering: Ordering,
    text_size: TextSize,
) -> DataFrame:
    """Assign each record a 1-based rank that increases with the sort order. Equal records share a rank."""
    return sort_across_blocks(
        blocks,
        text_size.n_blocks,
        get_fields,
        ordering,
        answer=lambda class_ids, offset: class_ids.astype(text_size.name_type)
        + (offset + 1),
        finish=lambda responses, class_ids: unpack(responses, text_size.name_type).take(
            class_ids
        ),
    )


def _byte_symbols(text: bytes) -> np.ndarray:
    shape = _SYMBOL_BYTES, math.ceil(len(text) / _SYMBOL_BYTES)
    return (
        np.ndarray(shape, ">u4", text + bytes(2 * _SYMBOL_BYTES), 0, (1, _SYMBOL_BYTES))
        .astype("u4", "C")
        .ravel()
    )


def _all_triples(symbols: np.ndarray) -> Fields:
    padded = np.concatenate([symbols, np.zeros(2, symbols.dtype)])
    return {
        name: padded[offset : offset + len(symbols)]
        for offset, name in enumerate(_TRIPLE_FIELDS)
    }


def _sampled_triples(symbols: np.ndarray) -> Fields:
    """Return the triples at 1 modulo 3, then those at 2 modulo 3. Each sequence ends in padding as a separator."""
    padded = np.concatenate([symbols, np.zeros(3 - len(symbols) % 3, symbols.dtype)])
    return {
        name: np.concatenate([column[1::3], column[2::3]])
        for name, column in _all_triples(padded).items()
    }


def _build_suffix_records(symbols: np.ndarray, sample_ranks: np.ndarray) -> Fields:
    """Build each suffix's comparison key: two symbols and the ranks of the next suffixes at 1 and 2 modulo 3."""
    n_symbols = len(symbols)
    mod1_ranks, mod2_ranks = sample_ranks.reshape(2, -1)
    return {
        "first": symbols,
        "second": _all_triples(symbols)["second"],
        "rank_1": np.repeat(mod1_ranks, 3)[1 : n_symbols + 1],
        "rank_2": np.repeat(mod2_ranks, 3)[:n_symbols],
        "residue": np.frombuffer(b"\0\1\2" * len(mod1_ranks), np.uint8)[:n_symbols],
    }


def _build_window_records(block: dict, sample_ranks: np.ndarray, length: int) -> Fields:
    """Build a suffix record for each window start, in text order, including the window's hash."""
    starts = window_starts(np.array(block["sizes"]), length)
    suffixes = _build_suffix_records(_byte_symbols(block["text"]), sample_ranks)
    suffix_idx = (
        np.arange(len(suffixes["first"]))
        .reshape(_SYMBOL_BYTES, -1)
        .T.ravel()
        .take(starts)
    )
    prefix_hashes = window_hashes(block["text"], length).take(starts)
    return {name: field.take(suffix_idx) for name, field in suffixes.items()} | {
        "prefix": prefix_hashes
    }


def _triple_order(triples: Fields | np.ndarray) -> np.ndarray:
    return lexicographic_argsort(*[triples[name] for name in _TRIPLE_FIELDS])


def _merged_order(suffixes: Fields | np.ndarray) -> np.ndarray:
    """Argsort suffixes by sorting the sample by rank and inserting each other suffix after the smaller sample ones."""
    mod0, mod1, mod2 = (
        np.flatnonzero(suffixes["residue"] == residue) for residue in range(3)
    )
    first, second, rank_1, rank_2 = (
        np.ascontiguousarray(suffixes[name]) for name in _SUFFIX_FIELDS
    )

    def argsort_with_mod0(
        sample_idx: np.ndarray, *keys: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        return lexicographic_argsort(
            *[
                np.concatenate([mod0_key.take(mod0), sample_key.take(sample_idx)])
                for mod0_key, sample_key in keys
            ]
        )

    order_with_mod2 = argsort_with_mod0(
        mod2, (first, first), (second, second), (rank_2, rank_1)
    )
    order_with_mod1 = argsort_with_mod0(mod1, (first, first), (rank_1, rank_2))
    n_smaller = np.zeros(len(mod0), np.int64)
    for order in (order_with_mod2, order_with_mod1):
        positions = np.flatnonzero(order < len(mod0))
        mod0_order = order.take(positions)
        n_smaller[mod0_order] += positions - np.arange(len(mod0))
    sorted_sample = np.concatenate([mod1, mod2]).take(
        lexicographic_argsort(np.concatenate([rank_1.take(mod1), rank_2.take(mod2)]))
    )
    return np.insert(sorted_sample, n_smaller.take(mod0_order), mod0.take(mod0_order))


def _is_repeat(class_ids: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but the first member of each equivalence class."""
    positions = np.arange(len(class_ids))
    first_positions = np.full(len(class_ids), len(class_ids))
    np.minimum.at(first_positions, class_ids, positions)
    return first_positions.take(class_ids) != positions
