"""Tests that each query with a DuckDB reference statement matches its columns, types and rows."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from epipanel.queries.catalog import all_queries
from tests.helpers import assert_results_equal, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since one query leaves most cores idle on such small tables."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_query(name, folder):
            tables_dir = request.getfixturevalue(folder)
            return pool.submit(lambda: QUERIES[name](spark, tables_dir).toArrow())

        yield {(case["name"], case["folder"]): submit_query(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), SQL_STATEMENTS[name])
    assert_results_equal(results[name, folder].result(), expected)
