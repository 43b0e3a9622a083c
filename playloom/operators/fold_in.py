"""Solve for the optimal non-negative user or game factors while holding the other side fixed.

The loss for each user or game is a quadratic whose coefficients are sums over its pairs. These sums can be
aggregated in chunks, so even the most popular game's pairs are never processed by a single task. The implicit loss
follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playloom.functions.arrays import from_matrix, to_matrix
from playloom.functions.vectors import explode_run_ids
from playloom.operators.factors import FactorModels, Vectors
from playloom.operators.joins import Lookup, join_lookups
from playloom.operators.ratings import count_pairs
from playloom.runtime.scratch import materialise

CHUNK_SIZE = 10_000
# The solver stops once the loss is provably within this relative tolerance of its minimum.
_LOSS_TOLERANCE = 1e-8
_MAX_SWEEPS = 100_000
_SUMS_SCHEMA = "sums array<double>"
_SOLUTION_SCHEMA = "features array<double>, loss double"


def fold_in_users(
    pairs: DataFrame, models: FactorModels, reg_params: Mapping[str, float]
) -> DataFrame:
    """Compute vectors for users missing from each run in `reg_params`, using their pairs with that run's games."""
    user_vectors = VectorSolver(pairs, "user_id").solve(
        models.games.of_runs(reg_params), reg_params, known=models.users
    )
    return user_vectors.withColumnRenamed("pairs", "known_games")


class VectorSolver:
    """Solves for user or game vectors, as selected by `key`. Pair counts are computed once and reused across solves.

    Each task processes about `piece_size` pairs at a time: a hash bucket of non-hot keys, or one chunk of a hot key.
    """

    def __init__(self, pairs: DataFrame, key: str, piece_size: int = CHUNK_SIZE):
        self._pairs, self._key = pairs, key
        self._buckets = ceil((pairs.count() + 1) / piece_size)
        hot_keys = count_pairs(pairs, key).filter(F.col("pairs") > piece_size)
        self._heavy = materialise(
            hot_keys.select(key, F.ceil(F.col("pairs") / piece_size).alias("pieces"))
        )
        self._has_heavy = not self._heavy.isEmpty()

    def solve(
        self,
        fixed: Vectors,
        reg_params: Mapping[str, float],
        implicit: bool = True,
        known: Vectors | None = None,
    ) -> DataFrame:
        """Return run_id, the key, its count of `pairs` with a fixed vector, the optimal `features` and their `loss`.

        The implicit loss sums c * (p - score)^2 over all fixed vectors, with p = 1 and c = 1 + rating for observed
        pairs and p = 0, c = 1 otherwise. The explicit loss sums (rating - score)^2 over observed pairs. Both add the
        run's regularisation parameter times the pair count times the squared L2 norm. Keys in `known` are skipped.
        """
        key, terms = self._key, self._terms(fixed, known)
        grams = (
            _collect_gram_matrices(gram_entries(fixed))
            if implicit
            else dict.fromkeys(fixed.counts, 0.0)
        )
        sum_terms = partial(_sum_terms, key=key, implicit=implicit)
        minimise = partial(_minimise_run, grams, reg_params)
        output_schema = _schema(terms, key, _SOLUTION_SCHEMA)
        non_hot_vectors = self._whole_keys(terms).applyInArrow(
            lambda batch: minimise(sum_terms(batch)), output_schema
        )
        if not self._has_heavy:
            return non_hot_vectors
        hot_sums = self._heavy_sums(terms, fixed, sum_terms).groupBy("run_id", key)
        return non_hot_vectors.union(
            hot_sums.applyInArrow(lambda batch: minimise(batch), output_schema)
        )

    def sums(self, fixed: Vectors) -> DataFrame:
        """Aggregate the implicit loss coefficients of each key's pairs into run_id, the key, `pairs` and `sums`."""
        key, terms = self._key, self._terms(fixed, None)
        sum_terms = partial(_sum_terms, key=key, implicit=True)
        non_hot_sums = self._whole_keys(terms).applyInArrow(
            lambda batch: sum_terms(batch), _schema(terms, key, _SUMS_SCHEMA)
        )
        return (
            non_hot_sums.union(self._heavy_sums(terms, fixed, sum_terms))
            if self._has_heavy
            else non_hot_sums
        )

    def _terms(self, fixed: Vectors, known: Vectors | None) -> DataFrame:
        lookups = [Lookup(fixed.rows, ["run_id", fixed.key])]
        if known is not None:
            lookups.insert(
                0,
                Lookup(
                    known.rows.select("run_id", self._key),
                    ["run_id", self._key],
                    "left_anti",
                ),
            )
        pairs = self._pairs
        if self._has_heavy:
            lookups.append(Lookup(self._heavy, self._key, "left"))
            # Spark infers this filter only for the hot-key branch. Applying it to both lets them reuse one shuffle.
            pairs = pairs.filter(F.col(self._key).isNotNull())
        return join_lookups(
            pairs.select(explode_run_ids(fixed.counts), "user_id", "game", "rating"),
            *lookups,
        )

    def _whole_keys(self, terms: DataFrame) -> GroupedData:
        non_hot_terms = (
            terms.filter(F.col("pieces").isNull()) if self._has_heavy else terms
        )
        return non_hot_terms.drop("pieces").groupBy(
            "run_id", F.pmod(F.xxhash64(self._key), self._buckets)
        )

    def _heavy_sums(
        self,
        terms: DataFrame,
        fixed: Vectors,
        sum_terms: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        salt = F.pmod(F.xxhash64(fixed.key), "pieces")
        chunks = terms.filter(F.col("pieces").isNotNull()).groupBy(
            "run_id", self._key, salt
        )
        return merge_sums(
            [
                chunks.applyInArrow(
                    lambda batch: sum_terms(batch),
                    _schema(terms, self._key, _SUMS_SCHEMA),
                )
            ],
            self._key,
        )


def merge_sums(
    partial_sums: Sequence[DataFrame], key: str, less: DataFrame | None = None
) -> DataFrame:
    """Merge partial `pairs` and `sums` into one row per run and key, subtracting `less` if given."""
    negated_cols = [
        (-F.col("pairs")).alias("pairs"),
        F.transform("sums", lambda value: -value).alias("sums"),
    ]
    signed_sums = [
        *partial_sums,
        *([] if less is None else [less.select("run_id", key, *negated_cols)]),
    ]
    entries = (
        reduce(DataFrame.unionByName, signed_sums)
        .select("run_id", key, "pairs", F.posexplode("sums").alias("position", "value"))
        .groupBy("run_id", key, "position")
        .agg(F.sum("pairs").alias("pairs"), F.sum("value").alias("value"))
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "value")))
    return entries.groupBy("run_id", key).agg(
        F.max("pairs").alias("pairs"), sorted_entries["value"].alias("sums")
    )


def gram_entries(vectors: Vectors) -> DataFrame:
    """Compute each run's Gram matrix, which accounts for unobserved pairs, as `row`, `column` and `value` entries."""
    products = (
        F.sum(F.col("x").cast("double") * F.get("features", i))
        for i in range(vectors.width)
    )
    elements = vectors.rows.select(
        "run_id", "features", F.posexplode("features").alias("row", "x")
    )
    gram_rows = elements.groupBy("run_id", "row").agg(
        F.array_compact(F.array(*products)).alias("sums")
    )
    return gram_rows.select(
        "run_id", "row", F.posexplode("sums").alias("column", "value")
    )


def merge_gram_entries(
    partial_grams: Sequence[DataFrame], less: DataFrame
) -> DataFrame:
    """Sum several `gram_entries` results element-wise and subtract `less`."""
    signed_entries = reduce(
        DataFrame.unionByName, partial_grams, less.withColumn("value", -F.col("value"))
    )
    return signed_entries.groupBy("run_id", "row", "column").agg(
        F.sum("value").alias("value")
    )


def solve_vectors_from_sums(
    sums: DataFrame, key: str, gram_df: DataFrame, reg_params: Mapping[str, float]
) -> DataFrame:
    """Compute the same result as `VectorSolver.solve` from stored `sums` and the fixed side's `gram_entries`."""
    minimise = partial(_minimise_run, _collect_gram_matrices(gram_df), reg_params)
    buckets = sums.groupBy(
        "run_id", F.pmod(F.xxhash64(key), ceil((sums.count() + 1) / CHUNK_SIZE))
    )
    return buckets.applyInArrow(
        lambda batch: minimise(batch), _schema(sums, key, _SOLUTION_SCHEMA)
    )


def _schema(df: DataFrame, key: str, extra_fields: str) -> str:
    return f"run_id string, {key} {df.schema[key].dataType.simpleString()}, pairs bigint, {extra_fields}"


def _collect_gram_matrices(entries: DataFrame) -> dict[str, np.ndarray]:
    """Collect one rank x rank Gram matrix per run to the driver."""
    values_by_run: dict[str, list] = {}
    for run_id, _, _, value in sorted(
        entries.select("run_id", "row", "column", "value").collect()
    ):
        values_by_run.setdefault(run_id, []).append(value)
    return {
        run_id: np.reshape(values, (isqrt(len(values)), -1))
        for run_id, values in values_by_run.items()
    }


def _minimise_run(
    grams: Mapping[str, np.ndarray | float],
    reg_params: Mapping[str, float],
    sums: pa.Table,
) -> pa.Table:
    run_id = sums["run_id"][0].as_py()
    return _minimise(sums, grams[run_id], reg_params[run_id])


def _sum_terms(terms: pa.Table, key: str, implicit: bool) -> pa.Table:
    """Compute each key's `pairs` count and `sums`, the flattened matrix M of its loss term z'Mz with z = (x, -1)."""
    terms = terms.sort_by(key)
    ends = np.asarray(
        pc.run_end_encode(terms[key].combine_chunks(), run_end_type=pa.int64()).run_ends
    )
    starts = np.concatenate([[0], ends[:-1]])
    vectors = to_matrix(terms["features"]).T
    ratings = np.asarray(terms["rating"])
    quadratic_coef, linear_coef, constant = (
        (ratings, 1 + ratings, 1 + ratings) if implicit else (1, ratings, ratings**2)
    )
    weighted = np.vstack([quadratic_coef * vectors, linear_coef])
    matrix_rows = [
        np.add.reduceat(weighted * component, starts, axis=1) for component in vectors
    ]
    matrix_rows.append(
        np.add.reduceat(np.vstack([linear_coef * vectors, constant]), starts, axis=1)
    )
    keys = terms.select(["run_id", key]).take(starts)
    return keys.append_column("pairs", [ends - starts]).append_column(
        "sums", from_matrix(np.vstack(matrix_rows).T)
    )


def _minimise(sums: pa.Table, gram: np.ndarray | float, reg_param: float) -> pa.Table:
    """Minimise each row's x'Ax - 2b'x + c subject to x >= 0 by coordinate descent, vectorised across rows.

    A's eigenvalues are at least the penalty, so ||projected gradient||^2 / penalty bounds the optimality gap.
    """
    rank = isqrt(len(sums["sums"][0])) - 1
    matrix = to_matrix(sums["sums"]).reshape(-1, rank + 1, rank + 1)
    penalty = reg_param * np.asarray(sums["pairs"])
    a = matrix[:, :rank, :rank] + gram
    b = matrix[:, rank, :rank]
    c = matrix[:, rank, rank]
    a[:, range(rank), range(rank)] += penalty[:, None]

    features = np.zeros_like(b)
    losses = np.zeros_like(c)
    active_rows = np.arange(len(b))
    x = np.zeros_like(b)
    for _ in range(_MAX_SWEEPS):
        for k in range(rank):
            x[:, k] = np.maximum(
                0, x[:, k] - (np.einsum("ni,ni->n", a[:, k], x) - b[:, k]) / a[:, k, k]
            )
        gradient = np.einsum("nij,nj->ni", a, x) - b
        features[active_rows], losses[active_rows] = (
            x,
            (x * (gradient - b)).sum(axis=1) + c[active_rows],
        )
        gap_bound = (np.where(x > 0, gradient, np.minimum(gradient, 0)) ** 2).sum(
            axis=1
        ) / penalty[active_rows]
        unconverged = gap_bound > _LOSS_TOLERANCE * losses[active_rows]
        if not unconverged.any():
            solution = sums.drop_columns("sums").append_column(
                "features", from_matrix(features)
            )
            return solution.append_column("loss", [losses])
        if unconverged.mean() < 0.5:
            active_rows = active_rows[unconverged]
            x = x[unconverged]
            a = a[unconverged]
            b = b[unconverged]
    raise ArithmeticError(
        "the vectors did not converge; the regularisation is too small"
    )
