"""Tests that compare vector search results with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playloom.operators import neighbours
from playloom.operators.factors import FactorModels
from playloom.operators.matching import find_top_matches
from playloom.operators.tile_search import SearchParams, find_best_matches
from playloom.queries import serving
from playloom.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.frames import make_df, count_shuffle_records, make_vectors

NO_EXCLUSIONS = np.empty((0, 2), dtype=int)


def generate_quantized_vectors(
    rng: np.random.Generator, count: int, rank: int
) -> np.ndarray:
    """Generate vectors with widely varying norms, many zeros and duplicates, and dot products free of rounding error."""
    return rng.integers(0, 3, (count, rank)) * 2.0 ** rng.integers(-6, 1, (count, 1))


def brute_force_top_k(
    query: np.ndarray, candidates: np.ndarray, barred: set[int], k: int
) -> list[tuple[int, float]]:
    scores = candidates @ query
    return [
        (idx, scores[idx].item())
        for idx in np.argsort(-scores, kind="stable").tolist()
        if idx not in barred
    ][:k]


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.integers(0, 999),
    st.sampled_from([1, 3, 200, 5000]),
    st.integers(1, 4),
    st.integers(1, 7),
    st.floats(0, 1),
)
def test_tile_search_matches_brute_force(seed, count, rank, k, excluded_fraction):
    rng = np.random.default_rng(seed)
    queries = generate_quantized_vectors(rng, 40, rank)
    candidates = generate_quantized_vectors(rng, count, rank)
    exclusion_mask = rng.random((40, count)) < excluded_fraction
    results = find_best_matches(
        queries,
        candidates,
        pa.array(range(count)),
        np.argwhere(exclusion_mask),
        SearchParams(k),
    )
    for query, is_excluded, matches in zip(
        queries, exclusion_mask, results.to_pylist()
    ):
        expected = brute_force_top_k(
            query, candidates, set(np.flatnonzero(is_excluded)), k
        )
        assert [tuple(match.values()) for match in matches] == expected


@pytest.mark.parametrize("count", [7, 131, 2500])
def test_duplicate_vectors_tie_despite_floating_point_error(count):
    rng = np.random.default_rng(count)
    queries = rng.random((203, 15))
    duplicates = np.tile(rng.random(15), (count, 1))
    results = find_best_matches(
        queries, duplicates, pa.array(range(count)), NO_EXCLUSIONS, SearchParams(3)
    )
    assert results.flatten().field("candidate").to_pylist() == [0, 1, 2] * 203


@pytest.mark.parametrize("rank", [1, 3, 8])
def test_cone_pruning_of_unit_vectors_preserves_top_matches(rank):
    rng = np.random.default_rng(rank)
    unit_vectors = rng.standard_normal((2000, rank))[rng.integers(2000, size=3000)]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    queries = np.vstack(
        [unit_vectors[:100], rng.standard_normal((100, rank)), np.zeros(rank)]
    )
    self_matches = np.column_stack([np.arange(100)] * 2)
    results = find_best_matches(
        queries,
        unit_vectors,
        pa.array(range(3000)),
        self_matches,
        SearchParams(5, decimals=9),
    )

    scores = np.round(queries @ unit_vectors.T, 9)
    scores[tuple(self_matches.T)] = -np.inf
    assert (
        results.flatten().field("candidate").to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )


def generate_random_models(
    spark, num_users: int, num_games: int, norm_sigma: float
) -> tuple[FactorModels, np.ndarray]:
    """Return random factors for a single run, along with each user's fifth-highest score."""
    rng = np.random.default_rng(3)
    queries, candidates = rng.random((num_users, 4), np.float32), rng.random(
        (num_games, 4), np.float32
    )
    candidates *= rng.lognormal(0, norm_sigma, (num_games, 1)) / np.linalg.norm(
        candidates, axis=1, keepdims=True
    )
    models = FactorModels(
        make_vectors(
            spark, [("a", *user) for user in enumerate(queries.tolist())], "user_id"
        ),
        make_vectors(
            spark,
            [
                ("a", str(game), vector)
                for game, vector in enumerate(candidates.tolist())
            ],
            "game",
        ),
    )
    return models, np.partition(queries.astype(float) @ candidates.T, -5)[:, -5]


@pytest.mark.parametrize("block_size", [3, 25, 1000])
def test_top_matches_are_independent_of_block_size(spark, block_size):
    rng = np.random.default_rng(5)
    factors_by_run = {
        "a": generate_quantized_vectors(rng, 90, 3),
        "b": generate_quantized_vectors(rng, 2, 2),
    }
    user_rows, game_rows = [], []
    for run_id, game_factors in factors_by_run.items():
        user_rows += [
            (run_id, *user)
            for user in enumerate(
                generate_quantized_vectors(rng, 30, game_factors.shape[1]).tolist()
            )
        ]
        game_rows += [
            (run_id, f"{game:02d}", vector)
            for game, vector in enumerate(game_factors.tolist())
        ]
    # User 0 owns nearly every game. Users 50 and 51 have all-zero vectors, and user 51 owns the first half of the games.
    user_rows += [("a", user, [0.0] * 3) for user in (50, 51)]
    owned = {(0, game) for game in range(88)} | {(51, game) for game in range(45)}
    owned |= set(map(tuple, rng.integers(0, 40, (300, 2)).tolist()))
    exclusions_df = make_df(
        spark,
        [(user, f"{game:02d}") for user, game in owned],
        "user_id bigint, game string",
    )

    queries_df = make_vectors(spark, user_rows, "user_id")
    candidates_df = make_vectors(spark, game_rows, "game")
    matches_df = find_top_matches(
        queries_df, candidates_df, SearchParams(4), exclusions_df, block_size
    )

    def build_expected_row(run_id: str, user: int, vector: list[float]) -> tuple:
        top_k = brute_force_top_k(
            np.array(vector),
            factors_by_run[run_id],
            {game for owner, game in owned if owner == user},
            4,
        )
        return run_id, user, [(f"{game:02d}", score) for game, score in top_k]

    assert_same_rows(matches_df, [build_expected_row(*row) for row in user_rows])


def test_owned_games_are_shuffled_once_across_runs(spark):
    ids_by_run = {"a": range(20), "b": range(5, 25), "c": range(20)}
    user_factors_df = make_vectors(
        spark,
        [(run_id, user, [1.0]) for run_id in ids_by_run for user in ids_by_run[run_id]],
        "user_id",
    )
    game_factors_df = make_vectors(
        spark,
        [
            (run_id, f"{game:02d}", [float(game)])
            for run_id in ids_by_run
            for game in ids_by_run[run_id]
        ],
        "game",
    )
    owned = [
        (user, f"{game:02d}")
        for user in range(30)
        for game in range(30)
        if game != user
    ]
    matches_df = find_top_matches(
        user_factors_df,
        game_factors_df,
        SearchParams(2),
        make_df(spark, owned, "user_id bigint, game string"),
    )
    assert count_shuffle_records(matches_df) <= len(owned) + 2 * 60
    assert_same_rows(
        matches_df,
        [
            (run_id, user, [(f"{user:02d}", float(user))])
            for run_id in ids_by_run
            for user in ids_by_run[run_id]
        ],
    )


def test_top_matches_when_highest_norm_candidates_resolve_search(spark):
    user_factors_df = make_vectors(spark, [("a", 1, [1.0]), ("a", 2, [0.0])], "user_id")
    game_factors_df = make_vectors(
        spark, [("a", f"{game:02d}", [float(game)]) for game in range(30)], "game"
    )
    expected = [
        ("a", 1, [("29", 29.0), ("28", 28.0)]),
        ("a", 2, [("00", 0.0), ("01", 0.0)]),
    ]
    assert_same_rows(
        find_top_matches(
            user_factors_df, game_factors_df, SearchParams(2), block_size=5
        ),
        expected,
    )


def load_factor_matrices(
    spark, data_dir: str, table_name: str, key: str
) -> dict[str, tuple[dict, np.ndarray]]:
    """Return the key-to-row-index mapping and the factor matrix for each run."""
    return {
        run_id: (
            {value: idx for idx, value in enumerate(run_pdf[key])},
            np.stack(run_pdf.features).astype(float),
        )
        for run_id, run_pdf in read_table(spark, data_dir, table_name)
        .toPandas()
        .groupby("run_id")
    }


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_recommendations_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    user_factors = load_factor_matrices(spark, data_dir, "user_factors", "user_id")
    game_factors = load_factor_matrices(spark, data_dir, "game_factors", "game")
    result_pdf = serving.approx_recommendations(spark, data_dir).toPandas()
    assert set(result_pdf.run_id) == user_factors.keys() & game_factors.keys()
    for run_id, run_pdf in result_pdf.groupby("run_id"):
        scores = user_factors[run_id][1] @ game_factors[run_id][1].T
        top_scores = np.sort(scores)[:, -5:]
        user_idx = run_pdf.user_id.map(user_factors[run_id][0])
        game_idx = run_pdf.game.map(game_factors[run_id][0])
        assert len(run_pdf) == len(set(zip(user_idx, game_idx))) == top_scores.size
        assert np.allclose(run_pdf.predicted_rating, scores[user_idx, game_idx])
        assert (
            run_pdf.predicted_rating >= top_scores[user_idx, 0] - 1e-6
        ).mean() >= 0.97
        assert run_pdf.predicted_rating.sum() >= 0.995 * top_scores.sum()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_nearest_neighbours_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_pdf = (
        serving.approx_similar_users(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    for run_id, (index_by_user, vectors) in load_factor_matrices(
        spark, data_dir, "user_factors", "user_id"
    ).items():
        run_pdf = result_pdf[result_pdf.run_id == run_id]
        is_nonzero = vectors.any(axis=1)
        unit_vectors = (
            vectors / np.where(is_nonzero, np.linalg.norm(vectors, axis=1), 1)[:, None]
        )
        is_valid_pair = np.outer(is_nonzero, is_nonzero) & ~np.eye(
            len(vectors), dtype=bool
        )
        cosines = np.where(is_valid_pair, unit_vectors @ unit_vectors.T, -1)
        user_idx = run_pdf.user_id.map(index_by_user).astype(int)
        neighbour_idx = run_pdf.other_user_id.map(index_by_user).astype(int)
        assert (
            len(run_pdf)
            == len(set(zip(user_idx, neighbour_idx)))
            == is_nonzero.sum() * min(5, is_nonzero.sum() - 1)
        )
        assert np.allclose(run_pdf.similarity, cosines[user_idx, neighbour_idx])
        assert (run_pdf.groupby("user_id").similarity.diff().dropna() <= 0).all()
        assert (
            run_pdf.similarity >= np.sort(cosines)[user_idx, -5:][:, 0] - 0.01
        ).sum() >= 0.95 * len(run_pdf)


def test_users_with_identical_vectors_each_get_k_neighbours(spark):
    identical_users_df = make_df(
        spark, [("a", user, [1.0, 2.0]) for user in range(203)], SCHEMAS["user_factors"]
    )
    neighbours_df = neighbours.find_approx_nearest_neighbours(
        identical_users_df, "user_id", block_size=20
    )
    assert (
        neighbours_df.where("user_id <> other_user_id AND similarity > 0.999")
        .drop("place")
        .distinct()
        .count()
        == 203 * 5
    )
