"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playloom.runtime.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = TempFolder(
            spark, f"{tempfile.gettempdir()}/playloom-{uuid.uuid4().hex}"
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` ends, or otherwise when Spark exits."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running job."""
    scoped_folders: list[TempFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame and read it back to truncate its lineage and give the optimizer its actual size."""
    return _write_and_reload(rows, _create_temp_folder(rows.sparkSession))


class WorkTable:
    """A scratch table for the state of an iterative computation. Only the latest version is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TempFolder | None = None

    def update(self, step_fn: Callable[[], DataFrame]) -> DataFrame:
        """Materialise the result of `step_fn`, then delete the previous version and the step's scratch tables."""
        previous_folder, self._folder = self._folder, _create_temp_folder(self._spark)
        with scratch_scope():
            state_df = _write_and_reload(step_fn(), self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return state_df


def _create_temp_folder(spark: SparkSession) -> TempFolder:
    folder = TempFolder(
        spark, f"{get_checkpoint_folder(spark).rstrip('/')}/playloom-{uuid.uuid4().hex}"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def _write_and_reload(rows: DataFrame, folder: TempFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
