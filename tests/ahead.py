"""Run a module's slow test cases concurrently, since Spark jobs on small tables leave the cores mostly idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def run_in_background(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Submit `run` with the parameters of every selected test that uses the requesting fixture.

    Yields a function that takes a test's parameters and returns the result of that call, or re-raises its exception.
    """
    with ThreadPoolExecutor(6) as pool:
        futures: dict[frozenset, Future] = {}

        def get_or_submit(params: dict) -> Future:
            key = frozenset(params.items())
            if key not in futures:
                futures[key] = pool.submit(run, **params)
            return futures[key]

        for item in request.session.items:
            if (
                item.module is request.module
                and request.fixturename in item.fixturenames
            ):
                get_or_submit(item.callspec.params)
        yield lambda **params: get_or_submit(params).result()
        pool.shutdown(cancel_futures=True)
