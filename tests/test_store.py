"""Tests for table consistency across reruns and failures, and for scratch storage in the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playloom.runtime import files
from playloom.runtime.files import TempFolder
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import (
    get_checkpoint_folder,
    materialise,
    create_scratch_folder,
    scratch_scope,
)
from playloom.runtime.settings import use_default_settings
from playloom.sources.store import KeyedTable, SortedTable, fingerprint
from playloom.sources.views import register_views
from tests.compare import assert_same_rows
from tests.frames import make_df, count_shuffle_records


def make_failing_df(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )


def test_failed_publish_preserves_previous_version_and_retry_replaces_it(spark, store):
    original_df = store.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stop"):
        store.publish("numbers", make_failing_df(spark))
    assert store.read("numbers").count() == 3
    store.publish("numbers", spark.range(5))
    assert (store.read("numbers").count(), original_df.count()) == (5, 3)


def test_publish_preserves_partition_column_type_and_position(spark, store):
    runs_df = make_df(spark, [("007", 1), ("1e3", 2)], "run_id string, size int")
    store.publish("runs", runs_df, ["run_id"])
    assert_same_rows(store.read("runs"), runs_df)
    store.publish("runs", runs_df.limit(0), ["run_id"])
    assert store.read("runs").dtypes == runs_df.dtypes


def test_table_is_reused_only_when_source_is_unchanged(spark, store):
    row_counts = [
        store.resuming(source).publish("numbers", spark.range(size)).count()
        for size, source in enumerate("aaba")
    ]
    assert row_counts == [0, 0, 2, 3]


def test_reading_unpublished_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def test_batch_append_is_idempotent_after_failed_attempt(spark, store):
    table = store.appended("numbers")
    with pytest.raises(Exception, match="stop"):
        table.add(1, make_failing_df(spark))
    for batch_id in (1, 1, 10, 2):
        table.add(batch_id, spark.range(2))
    assert (table.read().count(), table.last_batch()) == (6, 10)


def test_upserts_replace_rows_across_compactions(spark, store):
    schema = "key int, value int"
    table = KeyedTable(spark, store.path("values"), ["key"], compact_after=3)
    snapshots = [{}]
    for batch_id, updates in enumerate(
        [{1: 1, 2: 2}, {2: None}, {3: 3}, {1: 10}, {}, {3: 30, 4: 4}], start=1
    ):
        table.add(batch_id, make_df(spark, updates.items(), schema))
        snapshots.append(snapshots[-1] | updates)

    assert sum(name.endswith("compacted") for name in table.parts()) == 1
    for batch_id in (2, 4, 6):
        assert dict(table.read(as_of=batch_id).collect()) == snapshots[batch_id]
    assert dict(
        table.lookup(make_df(spark, [(2,), (3,), (9,)], "key int")).collect()
    ) == {2: None, 3: 30}


def test_read_skips_existence_checks_for_superseded_parts(spark, store, monkeypatch):
    table = SortedTable(spark, store.path("events"), "id", compact_after=2)
    for batch_id in range(1, 6):
        table.add(batch_id, spark.range(1))
        store.publish("numbers", spark.range(batch_id))

    checked_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    assert store.read("numbers").count() == 5 and len(checked_paths) == 1
    assert table.read().count() == 5 and len(checked_paths) <= 3 < len(table.parts())


def test_keyed_table_shuffle_size_is_independent_of_history_size(no_broadcast, store):
    no_broadcast.conf.set("spark.sql.shuffle.partitions", "32")
    keys_df = no_broadcast.range(5, 15).toDF("key")
    shuffle_counts = []
    for history_size in (5000, 50_000):
        table = KeyedTable(no_broadcast, store.path(f"it's {history_size}"), ["key"])
        table.add(
            0, no_broadcast.range(history_size).selectExpr("id AS key", "0 AS value")
        )
        table.add(1, no_broadcast.range(10).selectExpr("id AS key", "1 AS value"))
        matched_df = table.lookup(keys_df)
        shuffle_counts.append(
            count_shuffle_records(matched_df) + count_shuffle_records(table.read())
        )
        assert dict(matched_df.collect()) == {
            key: int(key < 10) for key in range(5, 15)
        }
    assert shuffle_counts[0] == shuffle_counts[1] < 100


def test_compacting_small_batches_does_not_rewrite_large_history(spark, store):
    table = SortedTable(spark, store.path("events"), "id", compact_after=3)
    history_files = table.add(1, spark.range(100_000, numPartitions=1)).inputFiles()
    for batch_id in range(2, 8):
        table.add(batch_id, spark.range(1, numPartitions=1))
    assert (
        set(history_files) < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 3
    )
    assert table.read().count() == store.current("events").count() == 100_006


def test_new_session_reads_current_state_of_all_table_types(spark, store):
    for batch_id, size in enumerate((2, 3)):
        store.section("full").publish("replaced", spark.range(size))
        store.appended("appended").add(batch_id, spark.range(size))
        store.keyed("keyed", ["id"]).add(
            batch_id, spark.range(batch_id, batch_id + size)
        )
    with pytest.raises(Exception, match="stop"):
        store.publish("unfinished", make_failing_df(spark))

    new_session = spark.newSession()
    row_counts = {
        view: new_session.table(view).count()
        for view in register_views(new_session, store.folder)
    }
    assert row_counts == {"full_replaced": 3, "appended": 5, "keyed": 4}


def test_fingerprint_ignores_row_order_but_not_duplicates(spark):
    fingerprints = [
        fingerprint(make_df(spark, zip(values), "value int"))
        for values in ([1, 2], [2, 1], [1, 2, 2, 2], [1, 3])
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        (materialised_df,) = run_concurrently(
            spark, [lambda: materialise(spark.range(1))]
        )
        path = materialised_df.inputFiles()[0].removeprefix("file://")
        assert (
            get_checkpoint_folder(spark).removeprefix("file:") in path
            and Path(path).exists()
        )
    assert not Path(path).exists() and Path(outer_folder.removeprefix("file:")).exists()


def test_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, str(tmp_path))


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    with use_default_settings(session, dict.fromkeys(config_keys, "3")):
        assert [session.conf.get(key, None) for key in config_keys] == ["8", "3"]
    assert [session.conf.get(key, None) for key in config_keys] == ["8", None]
