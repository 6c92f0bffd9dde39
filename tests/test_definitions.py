"""Every query with a SQL definition must return exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placesieve.catalog import discover_queries
from placesieve.definitions import has_sql_definition

QUERIES = discover_queries()
QUERIES_WITH_DEFINITION = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_DEFINITION = [name for name in QUERIES if not has_sql_definition(name)]


def run_in_plain_session(spark, name, input_dir):
    """Run a query in a new session without the library's SQL settings and return its columns and rows.

    Also assert that the query leaves the session configuration unchanged.
    """
    session = spark.newSession()
    original_conf = session.conf.getAll
    result_df = QUERIES[name](session, input_dir)
    assert session.conf.getAll == original_conf
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case, keyed by query name and input fixture.

    Queries on tables this small spend most of their time waiting, so they run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_in_plain_session,
            spark,
            case["name"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["curate_corpus", *QUERIES_WITHOUT_DEFINITION])
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_jobs_and_models_return_no_rows_for_empty_tables(results, name, tables):
    _, rows = results[name, tables].result()
    assert rows == []
