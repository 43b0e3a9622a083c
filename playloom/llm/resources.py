"""Helpers for limiting the disk and memory usage of corpus jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from playloom.runtime.scratch import WorkTable
from playloom.runtime.settings import use_default_settings

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each action ends rather than at the next JVM GC."""
    return use_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_and_checkpoint(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step, save its result to the shared checkpoint directory and discard its intermediate data."""
    with shuffle_cleanup(spark):
        return WorkTable(spark).update(step)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    The setting is not restored, because Spark reads it only when the caller executes the plan.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 << 20))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
