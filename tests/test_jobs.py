"""Tests for the output tables written by serving jobs and the CLI."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from playloom import cli
from playloom.operators.ratings import build_play_pairs
from playloom.plans import serving
from playloom.sources.tables import read_feed, read_log, read_models, read_runs


def list_commit_markers(store) -> set[Path]:
    return set(Path(store.folder).rglob("_COMMITTED"))


def test_serving_tables_are_partitioned_and_sorted(spark, odd_dir, store):
    pairs_df = build_play_pairs(read_log(spark, odd_dir))
    models = read_models(spark, odd_dir)
    serving.serve_best_models(read_runs(spark, odd_dir), models, store)
    serving.publish_residuals(pairs_df, models, store)
    serving.publish_user_errors(pairs_df, models, store)
    sort_keys = {
        "recommendations/*/experiment=full": lambda row: (row["user_id"], row["place"]),
        "residuals/*/run_id=001": lambda row: -row["residual"],
        "user_errors/*/run_id=001": lambda row: -row["user_rmse"],
    }
    for partition_glob, sort_key in sort_keys.items():
        paths = sorted(Path(store.folder).glob(f"{partition_glob}/*.parquet"))
        rows = [
            row for path in paths for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert rows and rows == sorted(rows, key=sort_key)


@pytest.mark.parametrize(
    "job, table", [("clean", "clean_log"), ("stream-top", "live_top_games")]
)
def test_cli_runs_job(spark, odd_dir, store, capsys, job, table):
    cli.main([job, odd_dir, store.folder])
    assert store.read(table).count() > 0 and "game" in capsys.readouterr().out
