"""Results remain correct when stages are recomputed after their shuffle output is lost."""

import pytest

from leadloom.catalog import QUERIES, get_duckdb_sql
from tests import plain


@pytest.mark.parametrize(
    "name", ["territory_leads", "address_clusters", "stream_intent_bursts"]
)
def test_lost_shuffle_output_does_not_change_results(odd_dir, failing_cluster, name):
    actual = QUERIES[name](failing_cluster, odd_dir).toArrow()
    assert plain.bag(actual) == plain.bag(plain.run_sql(odd_dir, get_duckdb_sql(name)))
