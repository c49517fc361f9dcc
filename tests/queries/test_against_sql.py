"""Check that each built-in query with reference SQL matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.queries.ready_made import QUERIES, SQL_STATEMENTS
from tests.sql_check import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_folder):
    """Run the selected comparisons concurrently, since each uses only one core on data this small.

    Each uses a new Spark session, without the SQL settings that `build_session` adds.
    """
    data_dirs = {"odd rows": odd_folder, "sample data": str(data_root / "sf0.001")}

    def compare_with_sql(query_name, dataset):
        result_df = QUERIES[query_name](spark.newSession(), data_dirs[dataset])
        assert_matches_sql(result_df, SQL_STATEMENTS[query_name], data_dirs[dataset])

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    assert SQL_STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("data", ["odd rows", "sample data"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
