"""Concurrent execution of independent Spark actions, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 6
) -> list[Result]:
    """Run the actions in the caller's job group and return their results in order.

    If one fails, the others still finish before its error is raised, so a retry can reuse their output.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
