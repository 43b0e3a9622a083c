"""Compare query results, ignoring row order and allowing for floating-point error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from playloom.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
