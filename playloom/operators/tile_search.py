"""Per-task kernel for vector search: top-k dot products between two bounded blocks of vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playloom.functions.arrays import to_lists

_INITIAL_CHUNK_SIZE = 128
_MAX_CHUNK_SIZE = 2048
# Keep the score matrix small enough to stay in the CPU cache during top-k selection.
_MAX_SCORES_PER_BATCH = 65_536
_FLOAT_MARGIN = 1e-9
_CONE_SIZE = 512
_ANGLE_MARGIN = 1e-6


class SearchParams(NamedTuple):
    """Parameters for a top-`k` search. If `decimals` is set, scores are rounded to that precision for comparison."""

    k: int
    decimals: int | None = None

    def may_improve(self, upper_bound, kth_score):
        """Return whether a score of up to `upper_bound` could enter the top k. Accepts arrays or Spark columns."""
        return (
            upper_bound * (1 + _FLOAT_MARGIN)
            + (0 if self.decimals is None else 10.0**-self.decimals)
            >= kth_score
        )

    def comparable(self, scores: np.ndarray) -> np.ndarray:
        return (
            scores
            if self.decimals is None
            else np.floor(scores * 10.0**self.decimals + 0.5)
        )


def matches_type(candidate_type: str) -> str:
    """Return the Spark DDL type of the `find_best_matches` result."""
    return f"array<struct<candidate {candidate_type}, score double>>"


def find_best_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: pa.Array,
    barred: np.ndarray,
    search: SearchParams,
) -> pa.ListArray:
    """Return the top-k (candidate, score) matches for each query, breaking ties by candidate order.

    `barred` holds the (query row, candidate row) pairs to exclude. Candidates are scanned in descending norm order,
    and a query is pruned once the product of the two norms cannot reach its k-th score. Unit vectors are instead
    grouped into cones of similar direction, which are pruned by their angle to the query.
    """
    top_k = _TopKBuffer(queries, candidates, barred, search)
    top_k.fill()

    is_filled = np.isfinite(top_k.scores)
    matches = [candidate_ids.take(top_k.picks[is_filled]), top_k.scores[is_filled]]
    return to_lists(
        pa.StructArray.from_arrays(matches, ["candidate", "score"]),
        is_filled.sum(axis=1),
    )


class _TopKBuffer:
    """Running top-k per query: candidate row indices in `picks` and their `scores`, with -inf for empty slots."""

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        barred: np.ndarray,
        search: SearchParams,
    ):
        self._queries = queries
        self._candidates = candidates
        self._search = search
        self._query_lengths = np.linalg.norm(queries, axis=1)
        self._lengths = np.linalg.norm(candidates, axis=1)
        self._on_sphere = np.allclose(self._lengths, 1)
        self._order = (
            _argsort_by_direction(candidates)
            if self._on_sphere
            else np.argsort(-self._lengths, kind="stable")
        )
        self._turns = np.argsort(self._order)
        self._barred = barred[np.argsort(barred[:, 0])]
        self._barred_turns = self._turns[self._barred[:, 1]]
        self.picks = np.zeros((len(queries), search.k), dtype=np.int64)
        self.scores = np.full(self.picks.shape, -np.inf)

    def fill(self) -> None:
        """Score each chunk of candidates against the queries whose top k it could still improve."""
        if self._on_sphere:
            self._fill_by_angle()
        else:
            self._fill_by_length()

    def _fill_by_angle(self) -> None:
        """Search each query's nearest cone first, then any other cones that the angular bound cannot prune."""
        starts = range(0, len(self._candidates), _CONE_SIZE)
        cones = [
            self._candidates[self._order[start : start + _CONE_SIZE]]
            for start in starts
        ]
        axes = _normalise_vectors(np.array([cone.mean(axis=0) for cone in cones]))
        directions = _normalise_vectors(self._queries)
        nearest = np.concatenate(
            [
                (batch @ axes.T).argmax(axis=1)
                for batch in np.array_split(directions, len(cones))
            ]
        )
        for cone_idx in np.unique(nearest):
            self._offer(
                nearest == cone_idx, starts[cone_idx], starts[cone_idx] + _CONE_SIZE
            )
        for cone_idx, (start, cone, axis) in enumerate(zip(starts, cones, axes)):
            min_angles = (
                _compute_angles(directions, axis)
                - _compute_angles(_normalise_vectors(cone), axis).max()
                - _ANGLE_MARGIN
            )
            upper_bounds = (
                self._query_lengths
                * self._lengths.max()
                * np.cos(np.clip(min_angles, 0, np.pi / 2))
            )
            is_active = (nearest != cone_idx) & self._search.may_improve(
                upper_bounds, self.scores[:, -1]
            )
            if is_active.any():
                self._offer(is_active, start, start + _CONE_SIZE)

    def _fill_by_length(self) -> None:
        start, chunk_size = 0, _INITIAL_CHUNK_SIZE
        while start < len(self._candidates):
            upper_bounds = self._query_lengths * self._lengths[self._order[start]]
            kth_scores = self.scores[:, -1]
            is_active = self._search.may_improve(upper_bounds, kth_scores)
            if not is_active.any():
                return
            self._offer(is_active, start, start + chunk_size)
            start = start + chunk_size
            chunk_size = min(2 * chunk_size, _MAX_CHUNK_SIZE)

    def _offer(self, is_active: np.ndarray, start: int, stop: int) -> None:
        chunk_idx = np.sort(self._order[start:stop])
        rows, cols = self._barred[
            (self._barred_turns >= start) & (self._barred_turns < stop)
        ].T
        excluded = np.column_stack(
            [np.cumsum(is_active)[rows] - 1, np.searchsorted(chunk_idx, cols)]
        )[is_active[rows]]
        top_idx, scores = _search_chunk(
            self._queries[is_active],
            self._candidates[chunk_idx],
            excluded,
            self._search,
        )

        merged_idx = np.hstack([self.picks[is_active], chunk_idx[top_idx]])
        scores = np.hstack([self.scores[is_active], scores])
        top_k_order = np.lexsort((merged_idx, -self._search.comparable(scores)))[
            :, : self._search.k
        ]
        self.picks[is_active] = np.take_along_axis(merged_idx, top_k_order, axis=1)
        self.scores[is_active] = np.take_along_axis(scores, top_k_order, axis=1)


def _argsort_by_direction(vectors: np.ndarray) -> np.ndarray:
    """Return indices that group similar vectors into cones by recursively bisecting along the principal axis."""
    if len(vectors) <= _CONE_SIZE:
        return np.arange(len(vectors))
    centred = vectors - vectors.mean(axis=0)
    order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    halves = np.split(order, [max(len(order) // (2 * _CONE_SIZE), 1) * _CONE_SIZE])
    return np.concatenate(
        [half[_argsort_by_direction(vectors[half])] for half in halves]
    )


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _compute_angles(unit_vectors: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ axis, -1, 1))


def _search_chunk(
    queries: np.ndarray, chunk: np.ndarray, barred: np.ndarray, search: SearchParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k row indices in the chunk and their scores, padding missing scores with -inf.

    Matrix multiplication may use different summation orders for identical vectors, so floating-point error could
    break their tie. Duplicates therefore reuse the first occurrence's score, and the top k are rescored in a fixed
    order.
    """
    _, first_idx, inverse = np.unique(
        chunk.view(f"V{chunk[0].nbytes}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    duplicate_idx = np.flatnonzero(first_idx[inverse] != np.arange(len(chunk)))
    batch_size = _MAX_SCORES_PER_BATCH // len(chunk)
    starts = range(0, len(queries), batch_size)
    results = []
    for start, excluded in zip(
        starts, np.split(barred, np.searchsorted(barred[:, 0], starts[1:]))
    ):
        batch = queries[start : start + batch_size]
        scores = search.comparable(batch @ chunk.T)
        scores[:, duplicate_idx] = scores[:, first_idx[inverse[duplicate_idx]]]
        rows, cols = excluded.T
        scores[rows - start, cols] = -np.inf
        top_idx, is_valid = _select_top_k(scores, search.k)
        results.append(
            (
                top_idx,
                np.where(
                    is_valid, (batch[:, None] * chunk[top_idx]).sum(axis=2), -np.inf
                ),
            )
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*results))


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of each row's top-k scores and a validity mask. Ties go to the lowest index."""
    rows = np.arange(len(scores))
    cols, is_valid = [], []
    for _ in range(k):
        cols.append(scores.argmax(axis=1))
        is_valid.append(scores[rows, cols[-1]] > -np.inf)
        scores[rows, cols[-1]] = -np.inf
    return np.column_stack(cols), np.column_stack(is_valid)
