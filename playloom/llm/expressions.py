"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return empty_if_null(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(empty_if_null(text), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums. Doubling the stride is O(n log n); appending would be O(n^2)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def seeded_uniform(*seeds: Column) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on the seeds, so retries reproduce it."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)
