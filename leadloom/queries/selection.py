"""Candidate rankings, selection reports and alternative allocations for the monthly pull."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import allocation, selection
from leadloom.operators.quotas import REQUEST_KEY
from leadloom.plans import pull_reports
from leadloom.plans.pull import LeadPull
from leadloom.session import run_in_parallel
from leadloom.sources.tables import Tables


def ranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank qualified candidates per request and company, by title score and by last-seen order."""
    qualified_candidates = LeadPull(Tables(spark, data_dir)).survivors
    return selection.rank_within_company(
        qualified_candidates, REQUEST_KEY, ["score", "last_seen"]
    )


def runners_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's qualified candidates that were not selected."""
    lead_pull = LeadPull(Tables(spark, data_dir))
    qualified_candidates = lead_pull.survivors
    ranked, selected = run_in_parallel(
        spark,
        lambda: selection.rank_within_company(qualified_candidates, REQUEST_KEY),
        lead_pull.picks,
    )
    return selection.runners_up(ranked, selected, REQUEST_KEY)


def fulfilment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested and delivered lead counts for each branch and industry."""
    lead_pull = LeadPull(Tables(spark, data_dir))
    selected = lead_pull.picks()
    return pull_reports.build_fulfilment_report(lead_pull.plan, selected)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's remaining candidates after every stage, to explain shortfalls."""
    return pull_reports.build_selection_funnel(LeadPull(Tables(spark, data_dir)))


def shared_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts assigned to multiple requests, so branches can avoid duplicate outreach."""
    return pull_reports.find_shared_leads(LeadPull(Tables(spark, data_dir)).picks())


def reallocate_unused_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate unused budget to requests that have more available companies than quota."""
    lead_pull = LeadPull(Tables(spark, data_dir))
    return allocation.reallocate_unused_quota(
        pull_reports.compute_request_supply(lead_pull), lead_pull.rules.budget
    )


def exclusive_lead_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the quotas, assigning each company to at most one branch and industry."""
    lead_pull = LeadPull(Tables(spark, data_dir))
    return allocation.allocate_exclusively(
        lead_pull.winners().drop("company_rank"), lead_pull.requests
    )
