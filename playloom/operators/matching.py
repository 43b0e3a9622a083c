"""Top-k maximum inner product search between two vector tables, within each run.

Both tables are hash-partitioned into bounded blocks, and each task searches one tile (a query block and a candidate
block). Vectors are never broadcast or collected, and the full score matrix is never materialised: each tile returns
only k matches per query.
"""

from dataclasses import replace
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.arrays import to_matrix
from playloom.functions.stats import quantise_score
from playloom.functions.vectors import norm, lookup_by_run_id
from playloom.operators.factors import Vectors
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import get_top_k_per_group
from playloom.operators.tile_search import SearchParams, find_best_matches, matches_type
from playloom.runtime.scratch import materialise

BLOCK_SIZE = 65_536
_MIN_BLOCK_SIZE = 1024
# Approximate cap on excluded pairs per tile, as a multiple of the block size.
_EXCLUSIONS_PER_VECTOR = 16
# The largest per-group limit that Spark pushes below a shuffle by default.
_HEAD_SIZE = 1000


def find_top_matches(
    queries: Vectors,
    candidates: Vectors,
    search: SearchParams,
    barred: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return run_id, the query key and `matches`, an array of (candidate, score) sorted by descending score.

    Ties are broken by the lower candidate key. `barred` holds the (query key, candidate key) pairs to exclude from
    every run and must not contain duplicates.

    If the candidates span multiple blocks, the first pass searches only the head: the vectors with the largest
    norms. A score is bounded by the product of the two norms, so this resolves most queries. The second pass
    searches the remaining queries against all candidates whose norm is large enough to improve any of their results.
    """
    queries, candidates = queries.of_runs(candidates.counts), candidates.of_runs(
        queries.counts
    )
    search_tiles = partial(
        _search_tiles, search=search, barred=barred, block_size=block_size
    )
    if max(candidates.counts.values(), default=0) <= block_size:
        return search_tiles(queries, candidates).drop("length")

    kth_score = F.coalesce(
        F.get("matches", search.k - 1)["score"], F.lit(float("-inf"))
    )
    head, min_head_norm, key_cutoff = _select_head_candidates(
        candidates, min(_HEAD_SIZE, block_size)
    )
    # All candidates tie for a zero query vector, so the lowest keys determine its result.
    is_tie_resolved = (F.col("length") == 0) & (
        F.get("matches", search.k - 1)["candidate"] <= key_cutoff
    ).eqNullSafe(True)
    is_unresolved = (
        search.may_improve(F.col("length") * min_head_norm, kth_score)
        & ~is_tie_resolved
    )
    first_pass = materialise(
        search_tiles(queries, head).withColumn("open", is_unresolved)
    )

    unresolved = first_pass.filter("open")
    required_norm = F.coalesce(F.try_divide(kth_score, "length"), F.lit(0.0))
    run_stats = (
        unresolved.groupBy("run_id")
        .agg(F.count("*").alias("queries"), F.min(required_norm).alias("need"))
        .collect()
    )
    remaining_queries = queries.rows.join(
        unresolved, ["run_id", queries.key], "left_semi"
    )
    meets_norm_bound = search.may_improve(
        norm(F.col("features")),
        lookup_by_run_id({run.run_id: run.need for run in run_stats}, "double"),
    )
    second_pass = search_tiles(
        replace(
            queries,
            rows=remaining_queries,
            counts={run.run_id: run.queries for run in run_stats},
        ),
        replace(candidates, rows=materialise(candidates.rows.filter(meets_norm_bound))),
    )
    return (
        first_pass.filter(~F.col("open"))
        .drop("open", "length")
        .unionByName(second_pass.drop("length"))
    )


def flatten_matches(
    matches: DataFrame, candidate_col: str, score_col: str
) -> DataFrame:
    """Explode `matches` into one row per match, with a 1-based `place` and the given candidate and score columns."""
    other_cols = matches.drop("matches").columns
    return matches.select(
        *other_cols, F.posexplode("matches").alias("position", "match")
    ).select(
        *other_cols,
        (F.col("position") + 1).alias("place"),
        F.col("match.candidate").alias(candidate_col),
        F.col("match.score").alias(score_col),
    )


def _select_head_candidates(
    candidates: Vectors, head_size: int
) -> tuple[Vectors, Column, Column]:
    """Return each run's largest-norm and lowest-key vectors, along with the norm cutoff and the key cutoff."""
    key = candidates.key
    with_norms = candidates.rows.withColumn("length", norm(F.col("features")))
    largest_norms = get_top_k_per_group(
        with_norms, ["run_id"], [F.desc("length"), key], head_size
    )
    lowest_keys = get_top_k_per_group(
        candidates.rows, ["run_id"], [key], head_size
    ).withColumn("low_key", F.col(key))
    combined = materialise(
        largest_norms.unionByName(lowest_keys, allowMissingColumns=True)
    )

    cutoffs = (
        combined.groupBy("run_id")
        .agg(F.min("length").alias("length"), F.max("low_key").alias("key"))
        .collect()
    )
    deduplicated = combined.select("run_id", key, "features").dropDuplicates(
        ["run_id", key]
    )
    return (
        replace(
            candidates,
            rows=deduplicated,
            counts=dict.fromkeys(candidates.counts, head_size),
        ),
        lookup_by_run_id(
            {cutoff.run_id: cutoff.length for cutoff in cutoffs}, "double"
        ),
        lookup_by_run_id(
            {cutoff.run_id: cutoff.key for cutoff in cutoffs}, candidates.key_type
        ),
    )


def _search_tiles(
    queries: Vectors,
    candidates: Vectors,
    search: SearchParams,
    barred: DataFrame | None,
    block_size: int,
) -> DataFrame:
    grid = _TileGrid(
        queries, candidates, 0 if barred is None else barred.count(), block_size
    )
    query = F.col(queries.key).alias("query")
    candidate = F.col(candidates.key).alias("candidate")

    # Queries and excluded pairs are unioned into one table. Fill unused columns with a placeholder or an empty
    # array, because Spark takes quadratic time to convert a long run of nulls to Arrow.
    placeholder = F.lit(0).cast(candidates.key_type).alias("candidate")
    left = queries.rows.select(
        F.col("run_id").alias("run"),
        query,
        placeholder,
        "features",
        grid.tiles_of_query(),
    )
    if barred is not None:
        if grid.is_shared:
            exclusions = join_lookup(
                barred,
                candidates.rows.select(candidates.key),
                candidates.key,
                "left_semi",
            )
        else:
            exclusions = join_lookup(
                barred, candidates.rows.select("run_id", candidates.key), candidates.key
            )
            exclusions = join_lookup(
                exclusions,
                queries.rows.select("run_id", queries.key),
                ["run_id", queries.key],
                "left_semi",
            )
        left = left.union(
            exclusions.select(
                F.lit(""), query, candidate, F.array(), grid.tile_of_pair()
            )
        )
    right = candidates.rows.select(
        "run_id",
        candidate,
        F.col("features").alias("vector"),
        grid.tiles_of_candidate(),
    )

    schema = f"run_id string, query {queries.key_type}, length double, matches {matches_type(candidates.key_type)}"
    left_tiles, right_tiles = (
        side.repartitionById(grid.tasks, "tile").groupBy("tile")
        for side in (left, right)
    )
    tile_matches = left_tiles.cogroup(right_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, search), schema
    )
    return (
        tile_matches
        if grid.has_one_column
        else _merge_tile_matches(tile_matches, search)
    ).withColumnRenamed("query", queries.key)


class _TileGrid:
    """Assigns tile ids across all runs. Within a run, query blocks are rows and candidate blocks are columns.

    Runs whose combined candidates fit in one block share tiles, so each excluded pair is shuffled once for all runs.
    """

    _MOST_TASKS = 100_000

    def __init__(
        self,
        queries: Vectors,
        candidates: Vectors,
        num_exclusions: int,
        block_size: int,
    ):
        grid_cols = {
            run_id: ceil(count / block_size)
            for run_id, count in candidates.counts.items()
        }
        num_query_replicas = sum(
            count * grid_cols[run_id] for run_id, count in queries.counts.items()
        )
        queries_per_core = (
            num_query_replicas
            / queries.rows.sparkSession.sparkContext.defaultParallelism
        )
        query_block_size = min(block_size, max(_MIN_BLOCK_SIZE, queries_per_core))
        min_tiles = num_exclusions / (_EXCLUSIONS_PER_VECTOR * block_size)
        self.is_shared = (
            num_exclusions > 0 and sum(candidates.counts.values()) <= block_size
        )
        query_counts = (
            dict.fromkeys(queries.counts, num_query_replicas)
            if self.is_shared
            else queries.counts
        )
        grid_rows = {
            run_id: min(
                count,
                ceil(max(count / query_block_size, min_tiles / grid_cols[run_id])),
            )
            for run_id, count in query_counts.items()
        }
        tile_counts = [grid_rows[run_id] * grid_cols[run_id] for run_id in grid_rows]
        if self.is_shared:
            tile_counts = [max(tile_counts, default=1)]
            self._start = F.lit(0)
            self._rows = F.lit(tile_counts[0])
            self._columns = F.lit(1)
        else:
            offsets = accumulate(tile_counts, initial=0)
            self._start = lookup_by_run_id(dict(zip(grid_rows, offsets)))
            self._rows = lookup_by_run_id(grid_rows)
            self._columns = lookup_by_run_id(grid_cols)

        self.tasks = max(1, min(sum(tile_counts), self._MOST_TASKS))
        self.has_one_column = max(grid_cols.values(), default=1) == 1
        self._row = F.pmod(F.xxhash64(queries.key), self._rows)
        self._column = F.pmod(F.xxhash64(candidates.key), self._columns)

    def tiles_of_query(self) -> Column:
        return F.explode(
            F.sequence(self._at(self._row, 0), self._at(self._row, self._columns - 1))
        ).alias("tile")

    def tiles_of_candidate(self) -> Column:
        first_tile = self._at(0, self._column)
        last_tile = self._at(self._rows - 1, self._column)
        return F.explode(
            F.sequence(first_tile, last_tile, self._columns.cast("int"))
        ).alias("tile")

    def tile_of_pair(self) -> Column:
        return self._at(self._row, self._column).alias("tile")

    def _at(self, row: Column | int, column: Column | int) -> Column:
        return (self._start + row * self._columns + column).cast("int")


def _search_tile(
    left: pa.Table, candidates: pa.Table, search: SearchParams
) -> pa.Table:
    """Search one tile. `left` holds its queries and excluded pairs; only query rows have non-empty features."""
    is_query = pc.list_value_length(left["features"]).cast(pa.bool_())
    queries = left.filter(is_query).sort_by("query")
    exclusions = left.filter(pc.invert(is_query))
    results = []
    for run_id in candidates["run_id"].unique():
        run_queries = queries.filter(pc.equal(queries["run"], run_id))
        if run_queries.num_rows:
            results.append(
                _search_run(
                    run_queries,
                    candidates.filter(pc.equal(candidates["run_id"], run_id)),
                    exclusions,
                    search,
                )
            )
    return pa.concat_tables(results) if results else pa.table({})


def _search_run(
    queries: pa.Table, candidates: pa.Table, exclusions: pa.Table, search: SearchParams
) -> pa.Table:
    """Return one run's matches within a tile. Exclusions whose query or candidate is not in the run are ignored."""
    candidates = candidates.sort_by("candidate")
    candidate_keys = candidates["candidate"].combine_chunks()
    indices = [
        pc.index_in(exclusions["query"], queries["query"]),
        pc.index_in(exclusions["candidate"], candidate_keys),
    ]
    excluded_indices = np.column_stack(
        pa.table(indices, ["query", "candidate"]).drop_null().columns
    )
    query_matrix = to_matrix(queries["features"])
    return pa.table(
        {
            "run_id": pa.repeat(candidates["run_id"][0], queries.num_rows),
            "query": queries["query"],
            "length": np.linalg.norm(query_matrix, axis=1),
            "matches": find_best_matches(
                query_matrix,
                to_matrix(candidates["vector"]),
                candidate_keys,
                excluded_indices,
                search,
            ),
        }
    )


def _merge_tile_matches(tile_matches: DataFrame, search: SearchParams) -> DataFrame:
    """Merge per-tile matches into one top-k list per query. Queries with no matches keep an empty list."""
    score = (
        F.col("score")
        if search.decimals is None
        else quantise_score(F.col("score"), search.decimals)
    )
    exploded = tile_matches.select("run_id", "query", F.inline_outer("matches"))
    top_matches = get_top_k_per_group(
        exploded, ["run_id", "query"], [score.desc_nulls_last(), "candidate"], search.k
    )
    ranked_matches = F.collect_list(
        F.when(
            score.isNotNull(),
            F.struct("place", F.struct("candidate", "score").alias("match")),
        )
    )
    return top_matches.groupBy("run_id", "query").agg(
        F.sort_array(ranked_matches)["match"].alias("matches")
    )
