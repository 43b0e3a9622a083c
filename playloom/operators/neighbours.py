"""Nearest-neighbour search by cosine similarity within each run. Zero vectors have no direction and are excluded."""

from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.arrays import from_matrix, to_lists, to_matrix
from playloom.functions.vectors import is_nonzero, norm, lookup_by_run_id, pad_vector
from playloom.operators.factors import Vectors
from playloom.operators.matching import flatten_matches, find_top_matches
from playloom.operators.ordering import with_row_number
from playloom.operators.ratings import SEED
from playloom.operators.tile_search import SearchParams, find_best_matches, matches_type

SIMILARITY_DECIMALS = 9
_KEY_BITS = 62


def find_nearest_neighbours(vectors: Vectors, k: int = 5) -> DataFrame:
    """Return each vector's exact k nearest neighbours. Similarities equal to nine decimals are ordered by key."""
    with_norms = vectors.rows.filter(is_nonzero(F.col("features"))).withColumn(
        "length", norm(F.col("features"))
    )
    unit_vector = F.zip_with(
        "features",
        F.array_repeat("length", F.size("features")),
        lambda x, l2_norm: x / l2_norm,
    )
    normalised = replace(
        vectors,
        rows=with_norms.select("run_id", vectors.key, unit_vector.alias("features")),
    )
    neighbour_key = f"other_{vectors.key}"
    self_pairs = (
        vectors.rows.select(vectors.key)
        .distinct()
        .withColumn(neighbour_key, F.col(vectors.key))
    )
    matches = find_top_matches(
        normalised,
        normalised.renamed(neighbour_key),
        SearchParams(k, SIMILARITY_DECIMALS),
        self_pairs,
    )
    return flatten_matches(matches, neighbour_key, "similarity")


def find_approx_nearest_neighbours(
    df: DataFrame,
    key: str,
    k: int = 5,
    num_orderings: int = 4,
    block_size: int = 1024,
    seed: int = SEED,
) -> DataFrame:
    """Return each vector's approximate k nearest neighbours, in time linear in the number of vectors.

    Vectors are sorted several times by random-hyperplane locality-sensitive hashing (LSH) keys, which places similar
    vectors close together. Each ordering is split into blocks by row position and searched block by block, so even
    many identical vectors cannot cause skew. The returned similarities are exact.
    """
    vectors = Vectors.of(df.filter(is_nonzero(F.col("features"))), key)
    sort_keys = _compute_lsh_keys(
        pad_vector(F.col("features"), vectors.width), vectors.width, num_orderings, seed
    )
    run_indices = {run_id: index for index, run_id in enumerate(vectors.counts)}
    replicated = vectors.rows.withColumn("run", lookup_by_run_id(run_indices))
    replicated = replicated.select(
        "*", F.posexplode(sort_keys).alias("ordering", "side")
    )
    numbered = with_row_number(replicated, ["run", "ordering", "side", key], "position")

    vector_count = lookup_by_run_id(vectors.counts)
    run_offset = num_orderings * lookup_by_run_id(
        dict(zip(vectors.counts, accumulate(vectors.counts.values(), initial=0)))
    )
    position = F.col("position") - run_offset - F.col("ordering") * vector_count
    # Merge the remainder into the last full block so that no block is too small to yield k neighbours.
    rows_per_block = max(block_size, k + 1)
    block_id = F.least(
        F.floor(position / rows_per_block),
        F.greatest(F.floor(vector_count / rows_per_block) - 1, F.lit(0)),
    )

    schema = f"run_id string, {key} {vectors.key_type}, matches {matches_type(vectors.key_type)}"
    block_matches = (
        numbered.select("run_id", "ordering", block_id.alias("block"), key, "features")
        .groupBy("run_id", "ordering", "block")
        .applyInArrow(lambda block: _search_block(block, key, k), schema)
    )
    bucket = F.pmod(F.xxhash64(key), F.ceil(vector_count / rows_per_block))
    merged = block_matches.groupBy("run_id", bucket).applyInArrow(
        lambda group: _merge_orderings(group, key, num_orderings), schema
    )
    return flatten_matches(merged, f"other_{key}", "similarity")


def _compute_lsh_keys(
    features: Column, num_dims: int, num_orderings: int, seed: int
) -> Column:
    hyperplanes = np.random.default_rng(seed).normal(
        size=(num_dims, num_orderings * _KEY_BITS)
    )
    # Factors are non-negative, so use hyperplanes containing the diagonal to avoid leaving all vectors on one side.
    hyperplanes -= hyperplanes.mean(axis=0)

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sign_bits = (to_matrix(vectors) @ hyperplanes > 0).reshape(
            -1, num_orderings, _KEY_BITS
        )
        # Decode as a Gray code so that consecutive keys differ in only one hyperplane's sign bit.
        return from_matrix(
            np.logical_xor.accumulate(sign_bits, axis=2)
            @ (1 << np.arange(_KEY_BITS)[::-1])
        )

    return F.arrow_udf(hash_vectors, "array<bigint>")(features)


def _search_block(block: pa.Table, key: str, k: int) -> pa.Table:
    block = block.sort_by(key)
    vectors = to_matrix(block["features"])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    self_pairs = np.column_stack(np.diag_indices(block.num_rows))
    matches = find_best_matches(
        vectors, vectors, block[key].combine_chunks(), self_pairs, SearchParams(k)
    )
    return block.select(["run_id", key]).append_column("matches", matches)


def _merge_orderings(block_matches: pa.Table, key: str, num_orderings: int) -> pa.Table:
    """Merge and deduplicate each vector's neighbour lists. Expects one list per ordering, all of equal length."""
    block_matches = block_matches.sort_by(key)
    vector_keys = block_matches.select(["run_id", key]).take(
        np.arange(0, block_matches.num_rows, num_orderings)
    )
    flat_matches = block_matches["matches"].combine_chunks().flatten()
    neighbour_ids = np.asarray(
        pc.rank(flat_matches.field("candidate"), tiebreaker="dense")
    ).reshape(vector_keys.num_rows, -1)
    order = np.lexsort(
        (
            neighbour_ids,
            -np.asarray(flat_matches.field("score")).reshape(neighbour_ids.shape),
        )
    )
    is_duplicate = (
        np.diff(np.take_along_axis(neighbour_ids, order, axis=1), prepend=0) == 0
    )

    list_length = order.shape[1] // num_orderings
    top_indices = np.take_along_axis(
        order, np.argsort(is_duplicate, kind="stable")[:, :list_length], axis=1
    )
    top_matches = flat_matches.take(
        (top_indices + np.arange(0, order.size, order.shape[1])[:, None]).ravel()
    )
    return vector_keys.append_column(
        "matches", to_lists(top_matches, np.full(vector_keys.num_rows, list_length))
    )
