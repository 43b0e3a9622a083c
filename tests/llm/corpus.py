"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import make_df, get_physical_plan

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_id",
    "row_hash",
    "size",
    "first",
    "start",
    "bits",
    "spans",
    "words",
    "component",
    "odd.name",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ]
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def assert_no_python_in_plan(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ID with nulls last, matching the order of precedence among duplicates."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
