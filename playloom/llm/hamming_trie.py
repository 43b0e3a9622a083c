"""Link 64-bit fingerprints within a maximum Hamming distance using a self-join on their binary trie.

Each trie node is a bit prefix. The join traverses pairs of nodes, accumulates the Hamming distance between their
prefixes and prunes a pair once it exceeds the maximum. Spark expands the top of the trie as a DataFrame of node pairs,
descending wherever a node is too large for one task. Tasks then traverse the subtree pairs. No match is missed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.components import union_nodes
from playloom.llm.resources import shuffle_partitions
from playloom.runtime.scratch import materialise

_LEVELS_PER_STEP = 4
_FRONTIER_PAIRS = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = 1 << 15
) -> DataFrame:
    """Return (`node`, `other`) edges that connect the distinct `bits` values as all pairs within `max_distance` would.

    Each task processes two subtrees of at most `subtree_size` values at a time and returns a spanning forest rather
    than every matching pair.
    """
    spark = fingerprints.sparkSession
    frontier = spark.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right"), F.lit(0).alias("errors")
    )
    subtree_pairs = []
    for depth in range(_LEVELS_PER_STEP, 65, _LEVELS_PER_STEP):
        nodes = fingerprints.groupBy(_prefix(depth).alias("prefix")).agg(
            F.count("*").alias("size")
        )
        pairs = _join_pair_nodes(
            _expand_node_pairs(frontier, max_distance), nodes, "size"
        )
        pairs = materialise(
            pairs.withColumn(
                "small", F.greatest("left_size", "right_size") <= subtree_size
            )
        )
        subtree_pairs.append(_with_subtrees(pairs.filter("small"), fingerprints, depth))
        frontier = pairs.filter(~F.col("small"))
        if frontier.isEmpty():
            break

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, depth, prefix_distance in zip(*batch.columns):
                sides = [
                    np.sort(side.values.to_numpy().view(np.uint64))
                    for side in (left, right)
                ]
                yield _spanning_forest(
                    *sides, depth.as_py(), prefix_distance.as_py(), max_distance
                )

    all_pairs = reduce(DataFrame.unionByName, subtree_pairs).repartition(
        shuffle_partitions(spark), "depth", "left", "right"
    )
    return all_pairs.select(
        "left_values", "right_values", "depth", "errors"
    ).mapInArrow(build_forests, "node long, other long")


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("bits", 64 - depth)


def _expand_node_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Expand node pairs by `_LEVELS_PER_STEP` levels, pruning symmetric duplicates and pairs beyond `max_distance`."""
    children = [
        F.struct(
            (F.shiftleft("left", 1) + left_bit).alias("left"),
            (F.shiftleft("right", 1) + right_bit).alias("right"),
            (F.col("errors") + (left_bit ^ right_bit)).alias("errors"),
        )
        for left_bit in (0, 1)
        for right_bit in (0, 1)
    ]
    for _ in range(_LEVELS_PER_STEP):
        pairs = pairs.select(F.inline(F.array(*children)))
        pairs = pairs.filter(
            (F.col("errors") <= max_distance) & (F.col("left") <= F.col("right"))
        )
    return pairs


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Inner-join both sides of each pair to `nodes`, adding `column` for each side."""
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.select(
                F.col("prefix").alias(side), F.col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _with_subtrees(pairs: DataFrame, fingerprints: DataFrame, depth: int) -> DataFrame:
    prefixes = pairs.select(F.explode(F.array("left", "right")).alias("prefix"))
    members = fingerprints.withColumn("prefix", _prefix(depth)).join(
        prefixes, "prefix", "left_semi"
    )
    subtrees = members.groupBy("prefix").agg(F.collect_list("bits").alias("values"))
    return _join_pair_nodes(pairs, subtrees, "values").withColumn("depth", F.lit(depth))


class _Subtree:
    """A binary trie over sorted values with a common prefix. A node is identified by the index of its first value."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the 0-bit child, 1-bit child (-1 if absent) and single-value flag for each node at `depth`."""
        if depth not in self._levels:
            prefixes = self.values >> (63 - depth)
            starts = np.flatnonzero(
                np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
            )
            has_left_sibling = np.concatenate(
                [[False], prefixes[starts[1:]] >> 1 == prefixes[starts[:-1]] >> 1]
            )
            parents = starts[np.arange(len(starts)) - has_left_sibling]
            children = np.full((2, len(prefixes)), -1, np.int32)
            children[(prefixes[starts] & 1).astype(np.intp), parents] = starts
            is_singleton = np.zeros(len(prefixes), bool)
            is_singleton[starts[~has_left_sibling]] = (
                np.diff(starts[~has_left_sibling], append=len(prefixes)) == 1
            )
            self._levels[depth] = children[0], children[1], is_singleton
        return self._levels[depth]


def _spanning_forest(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> pa.RecordBatch:
    values = np.concatenate([left, right]) if prefix_distance else left
    roots = np.arange(len(values))
    for left_indices, right_indices in _walk_pairs(
        _Subtree(left), _Subtree(right), depth, prefix_distance, max_distance
    ):
        union_nodes(roots, left_indices, right_indices + (len(values) - len(right)))
    has_parent = roots != np.arange(len(values))
    return pa.record_batch(
        {
            "node": values[has_parent].view(np.int64),
            "other": values[roots[has_parent]].view(np.int64),
        }
    )


def _walk_pairs(
    left: _Subtree,
    right: _Subtree,
    start_depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of value pairs within `max_distance`. Batched depth-first search keeps the frontier small."""
    root = np.zeros(1, np.int32)
    stack = [(start_depth, root, root, np.array([prefix_distance], np.int8))]
    while stack:
        depth, left_nodes, right_nodes, distances = stack.pop()
        if depth == 64:
            yield left_nodes, right_nodes
            continue
        *left_children, left_is_singleton = left.level(depth)
        *right_children, right_is_singleton = right.level(depth)

        # When both nodes hold a single value, compute the Hamming distance directly instead of descending.
        both_singletons = (
            left_is_singleton[left_nodes] & right_is_singleton[right_nodes]
        )
        left_leaves = left_nodes[both_singletons]
        right_leaves = right_nodes[both_singletons]
        is_match = (
            np.bitwise_count(left.values[left_leaves] ^ right.values[right_leaves])
            <= max_distance
        )
        yield left_leaves[is_match], right_leaves[is_match]

        branching = np.flatnonzero(~both_singletons)
        left_nodes, right_nodes, distances = (
            left_nodes[branching],
            right_nodes[branching],
            distances[branching],
        )
        next_left = [child[left_nodes] for child in left_children]
        next_right = [child[right_nodes] for child in right_children]
        child_pairs = []
        for left_bit, right_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            next_distances = distances + (left_bit ^ right_bit)
            is_valid = (
                (next_left[left_bit] >= 0)
                & (next_right[right_bit] >= 0)
                & (next_distances <= max_distance)
            )
            selected = np.flatnonzero(
                is_valid & (distances > 0) if left_bit > right_bit else is_valid
            )
            child_pairs.append(
                (
                    next_left[left_bit][selected],
                    next_right[right_bit][selected],
                    next_distances[selected],
                )
            )
        columns = [np.concatenate(parts) for parts in zip(*child_pairs)]
        for start in range(0, len(columns[0]), _FRONTIER_PAIRS):
            stack.append(
                (
                    depth + 1,
                    *[column[start : start + _FRONTIER_PAIRS] for column in columns],
                )
            )
