"""Fault injection for simulating a job crash at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from playloom.runtime import files


class Stopped(Exception):
    pass


@contextmanager
def fail_before_commit(*table_folders: str, batch: int | None = None) -> Iterator[None]:
    """Allow data writes to these tables but fail the commit for the given batch, or for any batch if None."""
    prefixes = tuple(
        f"{folder}/{'' if batch is None else f'{batch:010d}.'}"
        for folder in table_folders
    )
    original_write_text = files.write_text

    def write_or_fail(spark, path: str, text: str) -> None:
        if path.startswith(prefixes):
            raise Stopped(path)
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", write_or_fail)
        yield
