"""Tests that every query with reference SQL matches it on the sample, edge-case and empty datasets.

Queries that join large tables also run with broadcast joins disabled, since that is the only plan for a very large log.
"""

import importlib
import pkgutil

import pytest

import playloom.queries
from tests.ahead import run_in_background
from tests.compare import assert_matches_sql
from tests.frames import get_physical_plan

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        playloom.queries.__path__, prefix="playloom.queries."
    )
]
QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}
MODULES_WITH_JOINS = ("ratings", "evaluation", "serving", "incremental")
CASES = [(name, tables) for name in QUERIES for tables in ("sample", "odd", "empty")]
CASES += [
    (name, "unbroadcast")
    for name, (query, _) in QUERIES.items()
    if query.__module__.endswith(MODULES_WITH_JOINS)
]
CASES += [
    (f"stream_{name}", "unbroadcast")
    for name in ("newly_active_users", "purchase_to_play", "model_error")
]


@pytest.fixture(scope="module")
def compared(request, spark, small_dir, odd_dir, empty_dir):
    def compare_with_sql(name: str, tables: str) -> str:
        query, sql = QUERIES[name]
        data_dir = {"sample": small_dir, "empty": empty_dir}.get(tables, odd_dir)
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        if tables == "unbroadcast":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        return get_physical_plan(result_df)

    with run_in_background(request, compare_with_sql) as get_result:
        yield get_result


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql_without_cross_join(compared, name, tables):
    plan = compared(name=name, tables=tables)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
