"""Incremental pulls: a resumable lead table partitioned by region, and a monthly ledger."""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadloom.operators.quotas import get_region_targets
from leadloom.operators.rows import distinct_keys
from leadloom.plans.pull import LEAD_SCHEMA, LeadPull
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.lasting import PartitionedTable
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.sources.tables import Tables

REGIONS_PER_SCAN = 4


def get_target_regions(tables: Tables) -> list[int]:
    """Return the distinct region IDs in the targeting sheet, in ascending order."""
    regions = distinct_keys(get_region_targets(tables.targets), ["region_id"])
    return sorted(region_id for (region_id,) in regions.collect())


def run_regions(
    tables: Tables,
    path: str,
    region_ids: Iterable[int] | None = None,
    rules: Rules = DEFAULT_RULES,
    run_no: int = 1,
    regions_per_scan: int = REGIONS_PER_SCAN,
) -> DataFrame:
    """Pull the given regions (default: all) into the lead table at ``path`` and return the table.

    Completed regions are skipped, including those with no leads. A partially written region is
    pulled again, and its uncommitted output is never read. New rows are tagged with ``run_no``.

    Regions are written and committed one at a time. Each batch of ``regions_per_scan`` regions
    shares one directory scan, so an interruption loses at most one batch of work.
    """
    table = PartitionedTable(tables.spark, path, f"{LEAD_SCHEMA}, run_no int")
    requested_ids = get_target_regions(tables) if region_ids is None else region_ids
    pending_ids = sorted(set(requested_ids) - table.finished())
    for batch in batched(pending_ids, regions_per_scan):
        with scratch_scope(tables.spark):
            leads = materialize(LeadPull(tables, rules, region_ids=batch).leads())
            for region_id in batch:
                region_leads = leads.where(col("region_id") == region_id)
                table.add(region_leads.withColumn("run_no", lit(run_no)), region_id)
    return table.read()


def run_month(pull: LeadPull, path: str, month_no: int) -> DataFrame:
    """Append a month's leads to the ledger at ``path``, if not yet loaded, and return the ledger.

    Each request excludes companies that have already supplied it with a lead in the ledger.
    """
    ledger = PartitionedTable(pull.tables.spark, path, f"month_no int, {LEAD_SCHEMA}")
    if month_no not in ledger.finished():
        leads = pull.leads(served=ledger.read())
        ledger.add(leads.withColumn("month_no", lit(month_no)), month_no)
    return ledger.read()
