"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from playloom.llm.embedding_dedup import find_near_duplicate_vectors
from playloom.llm.itq import fit_quantiser, learn_rotation, normalise_rows
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True),
        unit_vectors.shape[1],
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def test_neighbour_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.standard_normal((40, 32)), 32)
    neighbours = rotate_vectors(base, 0.92, rng)
    dense_cluster = rotate_vectors(base[[0] * 70], 0.97, rng)
    vector_sets = [
        base,
        5 * neighbours,
        rotate_vectors(neighbours, 0.92, rng),
        rotate_vectors(base, 0.899, rng),
        dense_cluster,
        base[[1] * 100],
    ]
    vectors = rng.permutation(np.vstack(vector_sets)).astype(np.float32)
    unit_vectors = normalise_rows(vectors.astype(float), 32)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component, vec_id == component)
        for vec_id, component in components.items()
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([invalid_value] + [1.0] * 31 for invalid_value in (None, nan, inf)),
    ] * 2
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, 1000),
        *[(2000, [1.0, 2.0])] * 2,
        (None, [1.0, 2.1]),
    ]
    expected += (
        [(vec_id, 0, vec_id, True) for vec_id in range(1000, 1012)]
        + [(2000, 2, 2000, True)] * 2
        + [(None, 2, 2000, False)]
    )
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "node", "keys", "kept"
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, block_size=16), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_same_rows(
        find_near_duplicate_vectors(make_df(spark, rows, SCHEMA)),
        [(1, 0, 1, True)] * len(rows),
    )


@pytest.mark.parametrize("dimensions, offset", [(3, 0), (64, 0), (64, 1.5), (200, 0)])
def test_hash_table_recall_on_held_out_pairs_at_threshold(dimensions, offset):
    rng = np.random.default_rng(1)
    unit_vectors = normalise_rows(
        rng.standard_normal((3000, dimensions)) + offset, dimensions
    )
    quantiser = fit_quantiser(
        unit_vectors[:500], threshold=0.9, recall=0.99, key_bits=8, seed=0
    )
    hamming_distances = np.bitwise_count(
        quantiser.keys(unit_vectors[500:])
        ^ quantiser.keys(rotate_vectors(unit_vectors[500:], 0.9, rng))
    )
    assert (
        (hamming_distances == 0).any(axis=1)
        & (hamming_distances.sum(axis=1) <= quantiser.radius)
    ).mean() >= 0.97


def test_sketches_keep_all_candidates_and_full_codes_retrieve_each_once():
    rng = np.random.default_rng(3)
    unit_vectors = normalise_rows(rng.standard_normal((200, 64)), 64)
    quantiser = fit_quantiser(
        unit_vectors, threshold=0.9, recall=0.99, key_bits=16, seed=0
    )
    assert quantiser.tables > 2 * quantiser.sketched_tables
    sides = unit_vectors, rotate_vectors(unit_vectors, 0.9, rng)
    keys = [quantiser.keys(side) for side in sides]
    sketched_keys = [
        quantiser.sketched_keys(quantiser.sketches(side)) for side in sides
    ]

    match_counts = np.zeros((200, 200), int)
    for table in range(quantiser.tables):
        retrieved = quantiser.retrieved(*keys, table)
        assert quantiser.retrieved(*sketched_keys, table)[retrieved].all()
        left, right = (quantiser.keys(side, range(table, table + 1)) for side in sides)
        match_counts += retrieved & (left == right.T)
    assert match_counts.max() == 1 and match_counts.sum() == match_counts.trace() >= 194


def test_learned_rotation_reduces_quantisation_error_and_keeps_bits_balanced():
    points = np.random.default_rng(2).standard_normal((1000, 64)) * np.geomspace(
        3, 0.1, 64
    )
    before, after = (
        points @ learn_rotation(points, np.random.default_rng(0), steps)
        for steps in (0, 15)
    )
    assert ((np.sign(after) - after) ** 2).sum() < 0.9 * (
        (np.sign(before) - before) ** 2
    ).sum()
    assert np.allclose((after > 0).mean(axis=0), 0.5, atol=0.1)
