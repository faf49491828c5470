"""Test that every query with reference SQL matches DuckDB's result for that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import epilake.queries
from tests.comparison import assert_matches_sql

# Vary the session config by dataset, since results must not depend on it.
SETTINGS_BY_DATA = {
    "small_dir": {"spark.sql.ansi.enabled": "false"},
    "odd_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}


def queries_with_sql() -> dict:
    """Map query functions to the ``*_SQL`` constants named after them."""
    sql_by_query = {}
    for module_info in pkgutil.iter_modules(epilake.queries.__path__):
        members = vars(importlib.import_module(f"epilake.queries.{module_info.name}"))
        for member_name, sql in members.items():
            if member_name.endswith("_SQL"):
                name = member_name.lower()
                sql_by_query[
                    members.get(name) or members[name.removesuffix("_sql")]
                ] = sql
    return sql_by_query


SQL_BY_QUERY = queries_with_sql()


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def comparisons(request, spark):
    """Yield a comparison future per selected query. They run concurrently to keep all cores busy."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SETTINGS_BY_DATA[request.param].items():
        session.conf.set(key, value)

    def compare(query):
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_queries = [
        params["query"]
        for params in test_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
