"""The monthly pipeline, from the manually maintained input sheets to the exported leads."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leadloom.operators.profiles import with_profile_details
from leadloom.plans.pull import PICK_COLUMNS, LeadPull, with_lead_fields
from leadloom.plans.pull_reports import build_fulfilment_report
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.csv_files import write_leads_csv
from leadloom.sources.schemas import PROFILE_FIELDS
from leadloom.sources.scratch import materialize_with_metrics
from leadloom.sources.sheets import CODES_HEADER, read_branches, read_targets
from leadloom.sources.store import open_tables

_SEARCHED_TABLES = (
    "zip_centroids",
    "companies",
    "contacts",
    "intent_signals",
    "profiles",
)
_MATCHBACK_TABLES = ("customer_sites", "prospects")


class MonthlyRun(NamedTuple):
    """The result of a monthly run. ``leads_folder`` is ``None`` if there were no leads."""

    leads: DataFrame
    fulfilment: DataFrame
    leads_folder: str | None
    n_requested: int
    n_delivered: int


def run_monthly_pull(
    spark: SparkSession,
    data_dir: str,
    targets_csv: str,
    branches_csv: str,
    output_dir: str,
    budget: int = DEFAULT_RULES.budget,
    matchback: bool = DEFAULT_RULES.matchback,
    codes_heading: str = CODES_HEADER,
    store: str | None = None,
    **rule_overrides: Any,
) -> MonthlyRun:
    """Pull the month's leads for every region and export them.

    Writes the leads, with all profile fields, to ``<output_dir>/leads`` as CSV, and the requested
    and delivered counts to ``<output_dir>/fulfilment``. If ``matchback`` is false, the customer and
    prospect tables are not read. Tables available in ``store`` are read from there. Extra keyword
    arguments override other :class:`Rules` fields. All counts are observed during the writes.
    """
    rules = Rules(budget=budget, matchback=matchback, **rule_overrides)
    targets, branches = run_in_parallel(
        spark,
        lambda: read_targets(spark, targets_csv, codes_heading),
        lambda: read_branches(spark, branches_csv),
    )
    tables = open_tables(spark, data_dir, store, targets=targets, branches=branches)
    tables.open(*_SEARCHED_TABLES, *(_MATCHBACK_TABLES if matchback else ()))
    pull = LeadPull(tables, rules)
    picks, _ = run_in_parallel(
        spark, pull.picks, lambda: tables.optional("profile_details")
    )
    profiles, details = (
        tables.of_people(name, picks) for name in ("profiles", "profile_details")
    )
    leads = with_lead_fields(
        picks.select(*PICK_COLUMNS), profiles, rules, PROFILE_FIELDS
    )
    leads, n_leads = materialize_with_metrics(
        with_profile_details(leads, picks, details), count("*")
    )
    plan = pull.stored_plan
    fulfilment = build_fulfilment_report(plan.rows, picks)
    leads_folder, _ = run_in_parallel(
        spark,
        lambda: write_leads_csv(leads, f"{output_dir}/leads", n_leads),
        lambda: write_leads_csv(fulfilment, f"{output_dir}/fulfilment", plan.n_rows),
    )
    return MonthlyRun(leads, fulfilment, leads_folder, plan.total_quota, n_leads)
