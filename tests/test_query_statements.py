"""Tests that every query with a SQL equivalent returns exactly the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kopeck.plans.catalog import all_queries, list_sql_query_names
from tests.support import NO_BROADCASTS, assert_matches_reference_sql, write_tables

parametrize_sql_queries = pytest.mark.parametrize("name", list_sql_query_names())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pool():
    thread_pool = ThreadPoolExecutor(4)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def check(request, spark, pool, outcomes):
    """Compare the query under test with its reference SQL, or expect an empty result if it has no reference SQL.

    Tables this small leave most cores idle, so a test's first parametrized case submits all of its selected cases
    to a thread pool. Each case runs in its own SparkSession and waits only for its own future.
    """

    def assert_query_result(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = all_queries()[name](session, data_dir)
        if name in list_sql_query_names():
            assert_matches_reference_sql(result_df, data_dir, name)
        else:
            assert result_df.collect() == []

    def submit_and_wait(data_dir, settings=None):
        for case in request.session.items:
            if case.function is request.function and case not in outcomes:
                outcomes[case] = pool.submit(
                    assert_query_result,
                    case.callspec.params["name"],
                    data_dir,
                    settings or {},
                )
        outcomes[request.node].result()

    return submit_and_wait


@parametrize_sql_queries
def test_matches_reference_sql_on_sample_tables(check, small_dir, name):
    check(small_dir)


@parametrize_sql_queries
def test_matches_reference_sql_on_edge_case_tables_without_broadcasts(
    check, awkward_dir, name
):
    check(awkward_dir, NO_BROADCASTS)


@pytest.mark.parametrize("name", all_queries())
def test_handles_empty_tables(check, empty_dir, name):
    check(empty_dir)
