"""Connected components for clustering near duplicates."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.runtime.scratch import WorkTable, materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the edge list (`node`, `other`; both long) with a `component`: the id of a reachable node.

    Each iteration merges every node into its lowest-hash neighbour and keeps the edges between unmerged groups.
    The graph shrinks geometrically, even for long chains, and every iteration is materialised in the shared directory.
    Edges of high-degree nodes are aggregated map-side, and joins run between materialised tables, so Spark can split
    skewed partitions.
    """
    edge_table = WorkTable(links.sparkSession)
    links = edge_table.update(partial(_simplify_edges, links))
    mappings = [materialise(_select_leaders(links))]
    while not (
        links := edge_table.update(partial(_contract_edges, links, mappings[-1]))
    ).isEmpty():
        mappings.append(materialise(_select_leaders(links)))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def union_nodes(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run in-place union-find in one task. `roots` starts as 0, 1, 2, ... and maps each node to its set's minimum."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _simplify_edges(links: DataFrame) -> DataFrame:
    endpoints = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _select_leaders(links: DataFrame) -> DataFrame:
    lower_hash_node = F.when(
        F.xxhash64("node") < F.xxhash64("other"), F.col("node")
    ).otherwise(F.col("other"))
    candidates = links.select(
        F.explode(F.array("node", "other")).alias("node"),
        lower_hash_node.alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer")).alias("component")
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        links = (
            links.join(leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _simplify_edges(links)
