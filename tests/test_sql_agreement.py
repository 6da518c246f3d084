"""Check that every query with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spanline.queries.registry import discover_queries, get_query_sql
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        n: pool.submit(lambda n=n: QUERIES[n](spark, data_dir).toArrow())
        for n in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, get_query_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
