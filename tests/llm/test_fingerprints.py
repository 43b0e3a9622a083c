"""Test similarity digests against reference calculations and check their scores on edited text."""

from collections import Counter
from math import log2

import numpy as np
import pytest

from playloom.llm import fingerprints
from playloom.llm.fingerprints import (
    Rarity,
    digest,
    digest_similarity,
    entropy_classes,
    feature_starts,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

RARITY = Rarity(np.random.default_rng(0).permutation(fingerprints.ENTROPY_CLASSES))


def text_similarity(text: str, other_text: str) -> float:
    return digest_similarity(
        digest(text.encode(), RARITY), digest(other_text.encode(), RARITY)
    )


def test_entropy_classes_match_shannon_entropy_per_window():
    text = (
        f"{generate_text(0, 700)}{'=' * 100}é{''.join(map(chr, range(128)))}".encode()
    )
    byte_counts = (Counter(text[i : i + 64]).values() for i in range(len(text) - 63))
    entropies = [
        -sum(count / 64 * log2(count / 64) for count in window)
        for window in byte_counts
    ]
    assert entropy_classes(text) == pytest.approx(
        np.array(entropies) * 1000 / 6, abs=1.01
    )


def test_features_have_minimum_rank_in_at_least_sixteen_neighbourhoods():
    text = generate_text(1, 200).encode()
    ranks = RARITY.ranks[entropy_classes(text)].tolist()
    neighbourhoods = (
        range(max(start, 0), min(start + 64, len(ranks)))
        for start in range(-63, len(ranks))
    )
    min_rank_counts = Counter(
        min(neighbourhood, key=ranks.__getitem__) for neighbourhood in neighbourhoods
    )
    assert feature_starts(text, RARITY) == [
        start for start, count in min_rank_counts.items() if count >= 16
    ]


@pytest.mark.parametrize("words", [400, 8000])
def test_similarity_reflects_text_overlap(words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    midpoint = len(text) // 2
    edited = text[:midpoint] + other_text[:midpoint]
    assert text_similarity(text, text) == 1 and text_similarity(text, other_text) < 0.03
    assert 0.35 < text_similarity(text, edited) < 0.65 and text_similarity(
        edited, text
    ) == pytest.approx(text_similarity(text, edited))
    assert (
        text_similarity(text, f"shifted {text}") > 0.9
        and text_similarity(text, text[midpoint:] + text[:midpoint]) > 0.8
    )


def test_computes_fingerprints_and_similarity_for_edge_cases(spark):
    texts = [
        None,
        "",
        "x",
        "x" * 64,
        "ab" * 5000,
        generate_text(3, 50),
        generate_text(3, 50),
        generate_text(4, 60_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    rarity = Rarity.fit(docs_df)
    fingerprints_df = fingerprints.with_fingerprints(
        docs_df, rarity, {"fingerprint": "text", "of_extra": "row"}
    )
    actual = fingerprints_df.withColumn(
        "near", fingerprints.fingerprint_similarity("fingerprint", "of_extra")
    ).collect()
    assert_extra_columns_preserved(actual)
    assert [row.fingerprint for row in actual] == [
        digest((text or "").encode(), rarity) for text in texts
    ]
    assert [bool(row.fingerprint) for row in actual] == list(map(bool, texts)) and {
        row.near for row in actual
    } == {0}

    most_common_class = np.bincount(entropy_classes(texts[-1].encode())).argmax()
    assert (
        rarity.ranks[1000] == 0
        and rarity.ranks[most_common_class] >= 899
        and rarity.ranks[0] > rarity.ranks[most_common_class]
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert fingerprints.with_fingerprints(docs_df, Rarity.fit(docs_df)).collect() == []
