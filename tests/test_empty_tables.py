"""Every query runs on empty input tables and returns no spurious rows."""

from concurrent.futures import ThreadPoolExecutor

from leadloom.catalog import QUERIES
from leadloom.plans.tuning import THRESHOLDS
from leadloom.plans.validation import CHECKS
from tests.odd_tables import write_tables


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    write_tables(tmp_path, {})
    input_dir = str(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        counts = pool.map(
            lambda query: len(query(spark, input_dir).collect()), QUERIES.values()
        )
        non_empty = {
            name: count for name, count in zip(QUERIES, counts, strict=True) if count
        }
    assert non_empty == {
        "validate_inputs": len(CHECKS),
        "address_threshold_sweep": len(THRESHOLDS),
    }
