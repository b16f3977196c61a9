"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from wakemap.cli import get_builtin_queries

QUERIES = get_builtin_queries()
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
    """Run the selected cases concurrently, since single-threaded query planning dominates runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_sql(SQL_STATEMENTS[name], request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(results, name, tables):
    returns_row_per_zoom = name in ("robust_max_sampled", "stored_scales_sampled")
    assert results[name, tables].result().num_rows == (8 if returns_row_per_zoom else 0)
