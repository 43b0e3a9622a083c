"""Monitor stored models' errors on the live feed and update the models incrementally between training runs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.functions.stats import total
from playloom.operators import fold_in
from playloom.operators.cleaning import hours_played, plays
from playloom.operators.evaluation import predict_all
from playloom.operators.factors import FactorModels, Vectors
from playloom.operators.ratings import with_rating
from playloom.operators.recommend import flatten_recommendations, recommend_nested
from playloom.operators.runs import FULL, get_best_saved_runs, get_reg_params
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store
from playloom.streaming.dedup import deduplicate_feed
from playloom.streaming.hours import PlayedHours
from playloom.streaming.live import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    write_stream_to_table,
)

_ERROR_SUMS = ("pairs", "predictions", "absolute_error", "squared_error")
_ERROR_SCHEMA = (
    "run_id string, batch_no int, pairs bigint, predictions bigint, absolute_error double, squared_error double, "
    "rmse double, mae double"
)


def track_model_errors(
    feed: DataFrame,
    models: FactorModels,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Maintain `batch_model_errors`: each run's coverage and error metrics on the plays in each feed batch.

    The table stores counts and sums. Each micro-batch scores only the old and new values of the user-game pairs it
    updates and applies the delta, so a late record costs no more than any other.
    """
    hours_df = hours_played(deduplicate_feed(plays(feed)), within=["batch_no"])
    hours_table = store.keyed(
        "batch_hours", ["batch_no", *USER_GAME_KEY], hours_df.schema
    )
    errors_table = store.keyed(
        "batch_model_errors", ["run_id", "batch_no"], _ERROR_SCHEMA
    )

    def compute_error_metrics(batch_id: int, updates_df: DataFrame) -> DataFrame:
        retractions_df = hours_table.lookup(
            updates_df.select(hours_table.keys), batch_id - 1
        ).withColumn("sign", F.lit(-1))
        scored_df = predict_all(
            with_rating(
                retractions_df.unionByName(updates_df.withColumn("sign", F.lit(1)))
            ),
            models,
        )
        sign, residual = F.col("sign"), F.col("residual")
        terms = [
            sign,
            F.when(residual.isNotNull(), sign),
            sign * residual,
            sign * residual * residual,
        ]
        delta_df = materialise(
            scored_df.groupBy(errors_table.keys)
            .agg(*map(total, terms))
            .toDF(*errors_table.keys, *_ERROR_SUMS)
        )
        combined_df = delta_df.unionByName(
            errors_table.lookup(
                delta_df.select(errors_table.keys), batch_id - 1
            ).select(delta_df.columns)
        )
        sums_df = combined_df.groupBy(errors_table.keys).agg(
            *(F.greatest(F.sum(name), F.lit(0)).alias(name) for name in _ERROR_SUMS)
        )
        mse, mae = (
            F.try_divide(name, "predictions")
            for name in ("squared_error", "absolute_error")
        )
        return sums_df.withColumns({"rmse": F.sqrt(mse), "mae": mae})

    def update_error_metrics(batch_id: int, updates_df: DataFrame) -> None:
        errors_table.add(batch_id, partial(compute_error_metrics, batch_id, updates_df))

    live_table = write_stream_to_table(
        hours_table, hours_df, store, trigger, update_error_metrics
    )
    return replace(
        live_table,
        read=lambda: errors_table.read()
        .filter(F.col("pairs") > 0)
        .drop("absolute_error", "squared_error"),
    )


def maintain_best_model(
    log: DataFrame,
    feed: DataFrame,
    runs: DataFrame,
    models: FactorModels,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
) -> LiveTable:
    """Update a copy of the best stored all-player model from the feed; the result is each user's recommendations.

    Each micro-batch runs one alternating least squares (ALS) step: it solves the affected users' vectors from all
    their ratings so far, then the vectors of their games. New users and games are added once they are paired with a
    known game or user. An updated game vector can affect any user, so recommendations are computed from the vectors
    on read; `refreshed` flags the users whose own vector was updated by the feed.
    Tables are stored in a folder per run, so restarting after a better run is saved replays the feed for that run.
    """
    run_id = get_best_saved_runs(runs, models).get(FULL)
    models = models.of_runs([run_id])
    live_model = _IncrementalModel(
        log,
        models,
        get_reg_params(runs, FULL, models),
        store.section(f"fresh_models/{run_id}"),
    )
    return replace(
        live_model.hours.follow(feed, trigger, live_model.refresh),
        read=live_model.lists,
    )


class _IncrementalModel:
    """User and game factors, plus the sufficient statistics for solving game vectors: per-game sums over players and
    the Gram matrix of all users. Each micro-batch subtracts its users' old contributions and adds the new ones, which
    avoids rereading any other users, including the other players of a popular game.
    """

    def __init__(
        self,
        log: DataFrame,
        start: FactorModels,
        reg_params: dict[str, float],
        store: Store,
    ):
        self.hours = PlayedHours(log, store)
        self._start = start
        self._regularisation = reg_params
        self._users, self._games = (
            store.keyed(f"fresh_{key}_vectors", [key]) for key in USER_GAME_KEY
        )
        self._sums = store.keyed("game_sums", ["game"])
        self._gram = store.appended("user_gram")
        initial_writes = [
            (self._users, start.users.rows.withColumn("refreshed", F.lit(False))),
            (self._games, start.games.rows),
            (
                self._sums,
                partial(
                    _compute_game_sums, with_rating(self.hours.at_start), start.users
                ),
            ),
            (self._gram, fold_in.gram_entries(start.users)),
        ]
        run_concurrently(
            store.spark, (partial(table.add, 0, rows) for table, rows in initial_writes)
        )

    def refresh(self, batch_id: int, updates_df: DataFrame) -> None:
        run_parallel = partial(run_concurrently, updates_df.sparkSession)
        users_df = materialise(updates_df.select("user_id").distinct())
        old_pairs, new_pairs = run_parallel(
            partial(self._pairs, users_df, as_of) for as_of in (batch_id - 1, batch_id)
        )
        self._users.add(batch_id, partial(self._solved_users, new_pairs, batch_id))

        old_vectors, new_vectors = run_parallel(
            partial(self._vectors, users_df, as_of)
            for as_of in (batch_id - 1, batch_id)
        )
        gram_dfs = [
            self._gram.read_batch(batch_id - 1),
            fold_in.gram_entries(new_vectors),
        ]
        stats_updates = [
            (
                self._sums,
                partial(
                    self._corrected_sums,
                    batch_id,
                    (old_pairs, old_vectors),
                    (new_pairs, new_vectors),
                ),
            ),
            (
                self._gram,
                fold_in.merge_gram_entries(
                    gram_dfs, less=fold_in.gram_entries(old_vectors)
                ),
            ),
        ]
        sums_df, gram_df = run_parallel(
            partial(table.add, batch_id, rows) for table, rows in stats_updates
        )
        vectors_df = fold_in.solve_vectors_from_sums(
            sums_df.filter(F.col("pairs") > 0), "game", gram_df, self._regularisation
        )
        self._games.add(batch_id, _to_storage_schema(vectors_df, "game"))

    def lists(self) -> DataFrame:
        users_df, games_df = (
            materialise(table.read()) for table in (self._users, self._games)
        )
        nested_df = recommend_nested(FactorModels.of(users_df, games_df)).join(
            users_df.select("user_id", "refreshed"), "user_id"
        )
        recommendations_df = flatten_recommendations(nested_df)
        return recommendations_df.select(
            "run_id", "user_id", "place", "game", "predicted_rating", "refreshed"
        )

    def _pairs(self, users_df: DataFrame, as_of: int) -> DataFrame:
        return materialise(with_rating(self.hours.of(users_df, as_of)))

    def _vectors(self, users_df: DataFrame, as_of: int) -> Vectors:
        return replace(
            self._start.users,
            rows=materialise(self._users.lookup(users_df, as_of).drop("refreshed")),
        )

    def _solved_users(self, pairs: DataFrame, batch_id: int) -> DataFrame:
        game_vectors = replace(self._start.games, rows=self._games.read(batch_id - 1))
        vectors_df = fold_in.VectorSolver(pairs, "user_id").solve(
            game_vectors, self._regularisation
        )
        return _to_storage_schema(vectors_df, "user_id").withColumn(
            "refreshed", F.lit(True)
        )

    def _corrected_sums(
        self, batch_id: int, *snapshots: tuple[DataFrame, Vectors]
    ) -> DataFrame:
        old_sums_df, new_sums_df = run_concurrently(
            self._sums.spark,
            (partial(_compute_game_sums, *snapshot) for snapshot in snapshots),
        )
        delta_df = materialise(
            fold_in.merge_sums([new_sums_df], "game", less=old_sums_df)
        )
        return fold_in.merge_sums(
            [delta_df, self._sums.lookup(delta_df.select("game"), batch_id - 1)], "game"
        )


def _compute_game_sums(pairs: DataFrame, users: Vectors) -> DataFrame:
    return fold_in.VectorSolver(pairs, "game").sums(users)


def _to_storage_schema(vectors_df: DataFrame, key: str) -> DataFrame:
    return vectors_df.select("run_id", key, F.col("features").cast("array<float>"))
