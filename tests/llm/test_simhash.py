"""Test SimHash, the trie self-join and connected components against brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import xxhash

from playloom.llm.components import connected_components
from playloom.llm.hamming_trie import find_hamming_edges
from playloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.graphs import reference_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    base = generate_text(0, 600)
    texts = [base.replace(word, "changed") for word in base.split()[:25]] + [
        generate_text(i, i) for i in range(1, 20)
    ]
    texts += [
        base.upper(),
        None,
        "",
        " \n",
        "É a",
        "é A",
        "two  words",
        "two\x0bwords",
        "a b c " * 23_000,
    ]
    fingerprints = dict(enumerate(map(reference_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    expected = [
        (i, f"{fingerprints[i]:016x}", group, [*groups.values()].count(group))
        for i, group in groups.items()
    ]
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, enumerate(texts)))
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [(i, "the hot copy") for i in range(10, 500)] + [
        (10, "the hot copy"),
        (None, "THE hot copy"),
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, generate_text(1, 30)),
        (7, generate_text(2, 30)),
        (7, generate_text(3, 30)),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "repeat_no")
    ).collect()
    assert_extra_columns_preserved(deduplicated)
    assert_same_rows(
        [row[:2] for row in deduplicated], [(10, "the hot copy"), (1, None), *rows[-3:]]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_splitting_oversized_trie_nodes_preserves_connectivity(spark):
    rng = random.Random(0)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(rng.choice([57, 64]))
        for _ in range(8):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    [*range(52, 64), *range(0, 52, 7)], rng.randint(1, 5)
                )
            )
            values.add(value)
    fingerprints_df = make_df(
        spark, [(value - (value >> 63 << 64),) for value in values], "bits long"
    )
    actual = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(fingerprints_df, 3, subtree_size=24).collect()
    ]
    expected = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert reference_connected_components(
        values, actual
    ) == reference_connected_components(values, expected)


def test_connected_components_handles_path_and_star_graphs(no_broadcast):
    edges = [
        *pairwise(range(40)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -2),
        (-2, -1),
        (-1, -1),
    ]
    labels = dict(
        connected_components(
            make_df(no_broadcast, edges, "node long, other long")
        ).collect()
    )
    assert len(labels) == 342 and len(set(labels.values())) == 3
    assert reference_connected_components(
        labels, labels.items()
    ) == reference_connected_components(labels, edges)
