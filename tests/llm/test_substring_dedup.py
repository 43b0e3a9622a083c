"""Test suffix-array deduplication against a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playloom.llm.difference_cover import (
    TextSize,
    find_repeats_in_block,
    compute_suffix_ranks,
)
from playloom.llm.kernels import lexicographic_argsort, window_hashes
from playloom.llm.substring_dedup import BatchingConfig, remove_repeated_substrings
from tests.frames import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sort_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(
    rows: list[tuple], length: int
) -> dict[tuple, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sort_by_id(set(rows)):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id, text] = (
            list(map(tuple, spans)),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, batching: BatchingConfig
) -> None:
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    actual = remove_repeated_substrings(docs_df, length, batching).collect()
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    expected = brute_force_dedup(rows, length)
    for row in actual:
        assert (list(map(tuple, row.removed_spans)), row.kept) == expected[
            row.doc_id, row.text
        ], row.doc_id


def test_finds_duplicates_across_blocks_and_batches(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 14_000)
    rows = [
        (10 + i, f"{generate_text(i + 2, i)} {passage[i:]} {generate_text(i + 50, 30)}")
        for i in range(20)
    ]
    rows += [
        (1, long_text),
        (2, long_text[:500] + "é" + long_text[500:900] + long_text[65_400:66_000]),
        (3, long_text),
        (3, long_text),
    ]
    rows += [(4, "ab" * 3000), (5, "\0" * 150), (6, "😀" * 25), (7, "x" + "😀" * 25)]
    rows += [(8, passage[:99]), (9, "ba" * 50)]
    rows += [
        (40, None),
        (41, ""),
        (None, passage),
        (-5, passage[30:130]),
        (50, generate_text(99, 40) * 2),
    ]
    rows += [(60 + i, generate_text(100 + i // 2, 80) + str(i)) for i in range(16)]
    assert_matches_brute_force(
        spark, rows, 100, BatchingConfig(4096, home_bytes=4096, max_wave_blocks=2)
    )


@pytest.mark.parametrize("length, home_bytes", [(7, 10**6), (113, 0)])
def test_highly_repetitive_texts_match_brute_force(spark, length, home_bytes):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("ab\0", k=rng.randint(1, length // 2))) for _ in range(3)
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25)))) for i in range(40)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "6")
    assert_matches_brute_force(
        session, rows, length, BatchingConfig(30 * length, home_bytes)
    )


def test_handles_empty_input(spark):
    result_df = remove_repeated_substrings(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "removed_spans", "kept"]
        and result_df.isEmpty()
    )


def test_64_bit_ranks_order_suffixes_across_blocks(spark):
    strings = [
        np.random.default_rng(size).integers(1, 3, size, np.uint64)
        for size in (1, 2, 99, 100, 101)
    ]
    blocks_df = make_df(
        spark,
        enumerate(string.tobytes() for string in strings),
        "block long, values binary",
    ).coalesce(1)
    ranked = [
        (rank, strings[row.block][start : start + 9].tolist())
        for row in compute_suffix_ranks(
            blocks_df, 9, TextSize(len(strings), 1 << 40)
        ).collect()
        for start, rank in enumerate(np.frombuffer(row["values"], np.uint64).tolist())
    ]
    prefixes = [prefix for _, prefix in sorted(ranked)]
    assert len(prefixes) == 303 and prefixes == sorted(prefixes)
    assert len({rank for rank, _ in ranked}) == len(
        {(rank, tuple(prefix)) for rank, prefix in ranked}
    )


@given(
    st.lists(st.text("ab\0", min_size=1, max_size=9), min_size=1, max_size=5),
    st.integers(1, 130),
)
def test_finds_all_duplicates_in_single_block(patterns, length):
    segments = [
        (pattern * length)[: length + 20].encode() + pattern.encode()
        for pattern in patterns
    ]
    windows = [
        segment[i : i + length]
        for segment in segments
        for i in range(len(segment) - length + 1)
    ]
    duplicate_mask = find_repeats_in_block(
        {"text": b"".join(segments), "sizes": list(map(len, segments))}, length
    )
    assert duplicate_mask.tolist() == [
        window in windows[:i] for i, window in enumerate(windows)
    ]


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**64 - 1))))
def test_lexicographic_argsort_is_stable(pairs):
    keys = np.array(pairs, np.uint64).reshape(-1, 2)
    assert lexicographic_argsort(*keys.T).tolist() == sorted(
        range(len(pairs)), key=pairs.__getitem__
    )


@given(st.text("a\0", max_size=120), st.integers(1, 40))
def test_window_hashes_match_only_for_equal_windows(text, width):
    data = text.encode()
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    hashes = window_hashes(data, width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
