"""Reports on data quality and on user and game engagement, built from the raw log."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.operators import behaviour, engagement, quality, sketches
from playloom.operators.cleaning import matrix_cells, get_invalid_rows
from playloom.operators.reshape import unpivot_metrics, replicate_rows
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import materialise, scratch_scope
from playloom.sources.store import Store
from playloom.sources.tables import require_schema

DUPLICATE_CHECKS = (
    "duplicate_rows",
    "duplicate_user_games",
    "duplicate_user_game_actions",
)


def publish_quality_report(log: DataFrame, store: Store) -> DataFrame:
    """Publish `quality_report`, with one row per check, and detail tables of the duplicates and invalid values.

    The log is aggregated twice, concurrently: by all columns, and by user and game. All checks derive from these.
    """
    require_schema(log, "interactions")
    if all(
        map(store.is_current, ("quality_report", "bad_value_rows", *DUPLICATE_CHECKS))
    ):
        return store.read("quality_report")
    with scratch_scope():
        aggregations = [
            lambda: materialise(quality.notable_rows(log)),
            lambda: materialise(quality.rows_per_pair(log)),
        ]
        flagged_rows, pair_counts = run_concurrently(store.spark, aggregations)
        tables = {
            "duplicate_rows": flagged_rows.filter(F.col("row_count") > 1),
            "duplicate_user_games": pair_counts.filter(F.col("row_count") > 1),
            "duplicate_user_game_actions": quality.find_duplicate_actions(
                pair_counts, flagged_rows
            ),
            "bad_value_rows": replicate_rows(
                quality.bad_value_rows(flagged_rows), "row_count"
            ),
        }
        check_results = [
            tables[name].agg(F.count("*").alias(name)) for name in DUPLICATE_CHECKS
        ]
        check_results += [
            quality.compute_row_checks(flagged_rows),
            *quality.compute_key_checks(pair_counts),
        ]
        report = reduce(
            DataFrame.union,
            (unpivot_metrics(df, "check_name", "bigint") for df in check_results),
        )
        return store.publish_all({"quality_report": report, **tables})["quality_report"]


def publish_game_metrics(cells: DataFrame, store: Store) -> DataFrame:
    """Publish `game_metrics`, sorted by total purchases in descending order."""
    return store.publish("game_metrics", _build_sorted_game_metrics(cells))


def publish_metrics(log: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Publish `user_game_matrix`, then publish and return the derived `game_metrics` and `user_metrics`."""
    cells = store.publish("user_game_matrix", partial(matrix_cells, log))
    published = store.publish_all(
        {
            "game_metrics": _build_sorted_game_metrics(cells),
            "user_metrics": engagement.user_metrics(cells),
        }
    )
    return published["game_metrics"], published["user_metrics"]


def publish_engagement_report(log: DataFrame, store: Store) -> DataFrame:
    """Publish the metrics, user bins, correlations, scatter grids and top-k rankings, and return the summary metrics.

    Valid log rows are scanned to build the matrix. Invalid rows are scanned for users and games found nowhere else.
    """
    scans = [
        partial(publish_metrics, log, store),
        partial(materialise, get_invalid_rows(log).select(*USER_GAME_KEY)),
    ]
    (games, users), invalid_row_keys = run_concurrently(store.spark, scans)
    tables = {}
    for metrics, spec in [
        (games, behaviour.GAME_METRICS_SPEC),
        (users, behaviour.USER_METRICS_SPEC),
    ]:
        tables[f"{spec.name}_correlations"] = partial(
            behaviour.correlations, metrics, spec
        )
        tables[f"{spec.name}_scatter_density"] = partial(
            behaviour.scatter_density, metrics, spec
        )
        tables[f"top_{spec.name}s"] = partial(behaviour.top_k_by_measure, metrics, spec)
    jobs = [
        partial(_publish_headline_figures, users, games, invalid_row_keys, store),
        partial(store.publish_all, tables),
    ]
    return run_concurrently(store.spark, jobs)[0]


def publish_reach(sources: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Publish `<source>_reach_sketches` per source and estimate distinct users per game from the sketches alone."""
    published = store.publish_all(
        {
            f"{name}_reach_sketches": sketches.build_reach_sketches(log, name)
            for name, log in sources.items()
        }
    )
    return sketches.reach(reduce(DataFrame.union, published.values()), list(sources))


def _publish_headline_figures(
    users: DataFrame, games: DataFrame, left_out: DataFrame, store: Store
) -> DataFrame:
    key_dfs = (
        df.select(key).union(left_out.select(key)).dropna()
        for key, df in zip(USER_GAME_KEY, (users, games))
    )
    user_count, game_count = map(
        F.lit,
        run_concurrently(store.spark, (keys.distinct().count for keys in key_dfs)),
    )
    summary = engagement.headline_figures(users, user_count, game_count)
    tables = {
        "headline_figures": unpivot_metrics(summary, "metric", "double"),
        "user_bins": engagement.user_bins(users, user_count).orderBy("binned_games"),
    }
    return store.publish_all(tables)["headline_figures"]


def _build_sorted_game_metrics(cells: DataFrame) -> DataFrame:
    return engagement.game_metrics(cells).orderBy(
        F.desc_nulls_last("total_purchase"), "game"
    )
