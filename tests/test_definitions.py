"""Check that queries match their SQL definitions, and that queries without one run on edge-case input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from closingbell import definitions
from closingbell.catalogue import discover_queries
from tests.support import (
    SMALL_PARTITION_CONF,
    assert_matches_sql,
    connect_duckdb,
    settings,
    watching_plans,
)

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = [name for name in definitions.names() if name in QUERIES]


@pytest.fixture(scope="class")
def row_counts(request, spark):
    """Validate the class's selected queries on its dataset concurrently, since one query leaves most cores idle."""
    folder = request.getfixturevalue(request.cls.tables)

    def assert_no_slow_operators(plan):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)

    def validate_query(name):
        result_df = QUERIES[name](spark, folder)
        if name in DEFINED_QUERY_NAMES:
            return assert_matches_sql(
                result_df, connect_duckdb(folder), definitions.load_statement(name)
            )
        return len(result_df.collect())

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    plan_check = watching_plans(spark, assert_no_slow_operators)
    with settings(spark, request.cls.configuration), plan_check, ThreadPoolExecutor(
        6
    ) as pool:
        yield {name: pool.submit(validate_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


class TestOrdinaryTables:
    tables, configuration = "medium", {}

    @pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
    def test_query(self, row_counts, name):
        assert row_counts[name].result() > 0


class TestRoughTablesWithHotKeys:
    tables, configuration = "rough", SMALL_PARTITION_CONF

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, row_counts, name):
        row_counts[name].result()


class TestEmptyTables:
    tables, configuration = "empty", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, row_counts, name):
        count = row_counts[name].result()
        assert name in DEFINED_QUERY_NAMES or count == (
            1 if name == "approx_stock_counts" else 0
        )
