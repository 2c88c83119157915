"""Check each query against its reference SQL, where one exists, on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.catalog import discover_queries
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare_with_sql, QUERIES_WITH_SQL[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
