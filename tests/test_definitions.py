"""Test that each named query matches its reference SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, run_sql_definition, write_input_tables
from tickstrata.catalog import get_named_queries
from tickstrata.definitions import has_definition
from tickstrata.sources.tables import SCHEMAS

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


def query_futures(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small data."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in (item.callspec.params["name"] for item in items)
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return query_futures(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, strained, awkward_dir):
    return query_futures(request, strained, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return query_futures(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(name, results, data_dir):
    assert_same_table(results[name].result(), run_sql_definition(data_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    name, awkward_results, awkward_dir
):
    assert_same_table(
        awkward_results[name].result(), run_sql_definition(awkward_dir, name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(name, empty_results, empty_dir):
    result = empty_results[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_table(result, run_sql_definition(empty_dir, name))
    elif name == "gated_build":
        assert (
            sorted(result["status"].to_pylist())
            == ["pass"] * 2 * 21 + ["success"] * 2 * 5
        )
    else:
        assert result.num_rows == 0
