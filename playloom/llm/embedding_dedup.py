"""Near-duplicate detection for embeddings: multi-index hashing on learned binary codes, then exact cosine reranking.

The hash tables store only a short sketch of each vector. The full vector is shuffled only to the buckets where its
sketch has a candidate match, so the full data is not replicated once per table.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playloom.functions.arrays import from_matrix, to_matrix
from playloom.llm.components import connected_components, union_nodes
from playloom.llm.itq import Quantiser, fit_quantiser, normalise_rows
from playloom.llm.resources import shuffle_partitions, run_and_checkpoint
from playloom.llm.rows import bounded_sample
from playloom.operators.joins import join_lookup
from playloom.runtime.scratch import materialise

_VECTORS_PER_BUCKET = 128
_MIN_KEY_BITS = 6
# With one table per this many dimensions, the entries for a batch of tables are about twice the size of the vectors.
_DIMENSIONS_PER_TABLE = 8
_MIN_TABLES_PER_WAVE = 8
_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_BUCKET_KEY = ["dimensions", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if the double-precision cosine similarity of their `embedding` is at least `threshold`. There
    are no false positives, and `recall` is the fraction of pairs found at exactly the threshold. `component_id` is the
    smallest vec_id in the connected component, and the row with that id is kept. All rows are indexed, but the
    quantiser is trained on at most `sample_size` distinct vectors.

    Null, empty and zero vectors are never linked, nor are those with null or non-finite elements. Vectors of different
    lengths never match. Duplicate rows link to each other. Null ids are ignored unless a component has no other ids.

    Exact duplicates are collapsed before the search. Large buckets are split into tiles, each comparing two blocks of
    about `block_size` vectors and returning link counts and a spanning forest instead of all pairs. Hash tables are
    processed in batches, and each batch's scratch space is freed before the next one starts.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    spark = vectors.sparkSession
    digests = [
        F.when(
            _is_valid_embedding("embedding"), F.xxhash64(F.lit(name), "embedding")
        ).alias(name)
        for name in _DIGEST_COLUMNS
    ]
    hashed = vectors.select("vec_id", "embedding", *digests)

    def find_components() -> DataFrame:
        grouped = hashed.dropna(subset=_DIGEST_COLUMNS).groupBy(
            *_DIGEST_COLUMNS, "embedding"
        )
        distinct = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        # Materialise the non-deterministic node ids so that they cannot change after an executor is lost.
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "dimensions": F.size("embedding"),
        }
        distinct = materialise(distinct.withColumns(node_columns))
        quantiser = _fit_quantiser_on_sample(
            distinct, threshold, recall, sample_size, seed
        )
        candidates = [
            run_and_checkpoint(
                spark, partial(_candidates, distinct, quantiser, batch, block_size)
            )
            for batch in _batch_hash_tables(quantiser)
        ]
        embeddings = distinct.select("node", "copies", "embedding").hint("merge")
        tiles = reduce(DataFrame.unionByName, candidates).join(embeddings, "node")
        return _assign_components(
            distinct, materialise(_rerank(tiles, quantiser, threshold))
        )

    joined = join_lookup(
        materialise(hashed.drop("embedding")),
        run_and_checkpoint(spark, find_components),
        _DIGEST_COLUMNS,
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding(embedding: str) -> Column:
    all_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return all_finite & F.exists(embedding, lambda value: value != 0)


def _fit_quantiser_on_sample(
    distinct: DataFrame, threshold: float, recall: float, sample_size: int, seed: int
) -> Quantiser:
    """Fit a quantiser on a sample of the vectors of the most common length, sizing keys for the target bucket size."""
    most_common = (
        distinct.groupBy("dimensions")
        .count()
        .orderBy(F.desc("count"), "dimensions")
        .first()
    )
    if most_common is None:
        return Quantiser(np.zeros(1), np.zeros((1, 0)), tables=1, key_bits=0)
    dimensions, count = most_common
    eligible = distinct.filter(F.col("dimensions") == dimensions)
    sample = (
        bounded_sample(eligible, sample_size, _DIGEST_COLUMNS, count)
        .select("embedding")
        .toArrow()[0]
    )
    key_bits = max((count // _VECTORS_PER_BUCKET).bit_length(), _MIN_KEY_BITS)
    return fit_quantiser(to_matrix(sample), threshold, recall, key_bits, seed)


def _batch_hash_tables(quantiser: Quantiser) -> list[range]:
    tables = range(quantiser.tables)
    batch_size = max(
        len(quantiser.centre) // _DIMENSIONS_PER_TABLE, _MIN_TABLES_PER_WAVE
    )
    return [tables[start : start + batch_size] for start in tables[::batch_size]]


def _candidates(
    distinct: DataFrame, quantiser: Quantiser, tables: range, block_size: int
) -> DataFrame:
    """Return the tiles of the given tables where each `node` has a sketch match, along with its `block` in each."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        sketches = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        left, right, pair_mask = _find_candidate_pairs(
            tile, quantiser.sketched_keys(sketches), quantiser
        )
        return tile.drop_columns("sketch").take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    encoded = materialise(
        distinct.select(
            "node", "dimensions", _encode_embedding(quantiser, tables).alias("code")
        )
    )
    entries = encoded.select(
        "node",
        "dimensions",
        "code.sketch",
        F.posexplode("code.keys").alias("table", "key"),
    )
    tiles = _assign_tiles(
        entries.withColumn("table", F.col("table") + tables.start), block_size
    )
    return _group_by_tile(tiles).applyInArrow(
        filter_by_sketch, tiles.drop("sketch").schema
    )


def _encode_embedding(quantiser: Quantiser, tables: range) -> Column:
    @F.arrow_udf("struct<keys: array<long>, sketch: binary>")
    def encode(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        keys = np.empty((len(lengths), len(tables)), np.int64)
        sketches = np.empty(len(lengths), object)
        for length in np.unique(lengths):
            mask = lengths == length
            vectors = to_matrix(embeddings.filter(mask))
            keys[mask] = quantiser.keys(vectors, tables)
            sketches[mask] = np.fromiter(
                map(bytes, quantiser.sketches(vectors)), object
            )
        return pa.StructArray.from_arrays(
            [from_matrix(keys), pa.array(sketches, pa.binary())], ["keys", "sketch"]
        )

    return encode("embedding")


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign entries to tiles, splitting large buckets into blocks and replicating their entries once per block."""
    block_counts = entries.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_counts = join_lookup(
        entries,
        materialise(block_counts.filter(F.col("blocks") > 1)),
        _BUCKET_KEY,
        "left",
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    tiled = with_counts.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    tiled = tiled.withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return tiled.withColumns(tile_columns).drop("blocks", "partner")


def _rerank(tiles: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Rerank by exact cosine. Per tile, return each matched `node`, its `linked` row count and its root (`other`)."""

    def rerank_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = to_matrix(tile["embedding"])
        tables = range(max(tile["table"][0].as_py(), quantiser.sketched_tables))
        left, right, link_mask = _find_candidate_pairs(
            tile, quantiser.keys(vectors, tables), quantiser
        )
        unit_vectors = normalise_rows(vectors, vectors.shape[1])
        link_mask &= unit_vectors[left] @ unit_vectors[right].T >= threshold

        src, dst = (
            side[indices] for side, indices in zip((left, right), np.nonzero(link_mask))
        )
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        union_nodes(roots, src, dst)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        return pa.table(
            {"node": nodes, "other": nodes[roots], "linked": link_counts}
        ).filter(link_counts > 0)

    return _group_by_tile(tiles).applyInArrow(
        rerank_tile, "node long, other long, linked long"
    )


def _group_by_tile(tiles: DataFrame) -> GroupedData:
    """Group by tile using a fixed partition count, since tiles are too CPU-heavy to partition by data size."""
    return tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)


def _find_candidate_pairs(
    tile: pa.Table, keys: np.ndarray, quantiser: Quantiser
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and a mask of the pairs retrieved by its hash table."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    pair_mask = quantiser.retrieved(keys[left], keys[right], table)
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask


def _assign_components(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector."""
    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    joined = distinct.join(link_counts, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    component = F.coalesce("component", "node").alias("component")
    members = materialise(
        joined.select(*_DIGEST_COLUMNS, "first_id", n_links.alias("n_links"), component)
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members, component_ids, "component").select(
        *_DIGEST_COLUMNS, "n_links", "component_id"
    )
