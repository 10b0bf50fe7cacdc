"""Every query with a DuckDB reference implementation returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadloom.catalog import QUERIES, get_duckdb_sql
from tests import plain

QUERIES_WITH_SQL = [name for name in QUERIES if get_duckdb_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, tables, results, folders):
    actual = results[name, tables].result()
    expected = plain.run_sql(folders[tables], get_duckdb_sql(name))
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert plain.bag(actual) == plain.bag(expected)
