"""End-to-end lead pull queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.operators.quotas import PULL_TYPES
from leadloom.operators.rows import union_batches
from leadloom.plans import accounts, branch, ledger, pull
from leadloom.plans.monthly import run_monthly_pull
from leadloom.plans.paged import select_paged_leads
from leadloom.plans.pull import LEAD_COLUMNS, LEAD_SCHEMA, LeadPull
from leadloom.plans.refresh import refresh_leads
from leadloom.plans.saved import run_saved_response_pull
from leadloom.plans.upload import UPLOAD_FIELDS, upload_leads
from leadloom.rules import LEGACY_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import scratch_folder
from leadloom.sources.sheets import write_branches, write_targets
from leadloom.sources.store import create_scratch_store
from leadloom.sources.tables import Tables

_SHOWN_DELIVERY_FIELDS = """
    contact_id first_name last_name job_title email phone direct_phone_do_not_call
    street city zip metro_area management_level company_name company_phone company_website
""".split()


def monthly_lead_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pull: allocate the budget, select every region's leads and export them."""
    return _run_monthly_pull_from_tables(spark, data_dir, matchback=True)


def monthly_pull_without_matchback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly pull without suppressing contacts at customer or prospect addresses."""
    return _run_monthly_pull_from_tables(spark, data_dir, matchback=False)


def monthly_pull_legacy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monthly leads using the legacy rules."""
    return pull.pull_all_leads(Tables(spark, data_dir), LEGACY_RULES)


def territory_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select new nearby contacts with a target title, one per branch, industry and company."""
    return pull.territory_leads(Tables(spark, data_dir)).drop("pull")


def intent_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one new contact at each nearby company with buying intent, per branch and industry."""
    return pull.pull_intent_leads(Tables(spark, data_dir)).drop("pull")


def account_list_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one new, reachable lead for each row submitted by an account manager."""
    return accounts.account_list_leads(Tables(spark, data_dir))


def account_list_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account list row's lead with its full profile, or the reason it has no lead."""
    delivery = accounts.deliver_account_list(
        Tables(spark, data_dir), scratch_folder(spark)
    )
    return delivery.select("list_row_id", "outcome", *_SHOWN_DELIVERY_FIELDS)


def branch_lead_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run territory and intent pulls for the largest branch from a store and union the leads."""
    tables = create_scratch_store(
        spark, data_dir, "profiles", "customer_sites", "prospects"
    )
    branch_id = branch.find_largest_branch(tables)
    if branch_id is None:
        return spark.createDataFrame([], LEAD_SCHEMA)
    tasks = (
        partial(branch.run_branch_pull, tables, branch_id, pull_type)
        for pull_type in PULL_TYPES
    )
    return union_batches(*(run.leads for run in run_in_parallel(spark, *tasks)))


def paged_lead_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select leads page by page, with same-company contacts as fallbacks for suppressed ones."""
    return select_paged_leads(LeadPull(Tables(spark, data_dir)))


def leads_from_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select leads from saved vendor responses, without purchasing the data again."""
    return run_saved_response_pull(Tables(spark, data_dir), scratch_folder(spark)).drop(
        "pull"
    )


def contacts_per_site_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monthly leads using the targeting sheet's limit on contacts per company."""
    lead_pull = LeadPull(Tables(spark, data_dir), Rules(honour_contacts_per_site=True))
    selected = lead_pull.picks()
    leads = pull.with_lead_fields(selected, lead_pull.profiles_of(selected))
    return leads.select(
        *LEAD_COLUMNS, col("company_rank").cast("bigint").alias("score_rank")
    )


def consent_screened_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monthly leads, excluding contacts based on jurisdiction and do-not-call flags."""
    return pull.pull_all_leads(Tables(spark, data_dir), Rules(screen_consent=True))


def resumable_region_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull half of the regions, resume for the rest in a second run, and return the lead table."""
    tables = Tables(spark, data_dir)
    path = scratch_folder(spark)
    regions = ledger.get_target_regions(tables)
    ledger.run_regions(tables, path, regions[: len(regions) // 2], run_no=1)
    return ledger.run_regions(tables, path, regions, run_no=2)


def next_month_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead ledger after two monthly runs; the second skips delivered companies."""
    lead_pull = LeadPull(Tables(spark, data_dir))
    path = scratch_folder(spark)
    ledger.run_month(lead_pull, path, 1)
    return ledger.run_month(lead_pull, path, 2)


def refresh_delivered_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads that are added, updated or withdrawn after applying newer enrichments."""
    return refresh_leads(Tables(spark, data_dir), scratch_folder(spark))


def marketing_platform_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the monthly leads to the marketing platform and return each contact with its batch."""
    leads = LeadPull(Tables(spark, data_dir)).leads(UPLOAD_FIELDS)
    return upload_leads(leads, scratch_folder(spark))


def _run_monthly_pull_from_tables(
    spark: SparkSession, data_dir: str, matchback: bool
) -> DataFrame:
    """Write the targets and branches tables to CSV, as the monthly pull requires, then run it."""
    tables = Tables(spark, data_dir)
    scratch_dir = scratch_folder(spark)
    targets_csv = f"{scratch_dir}/targets"
    branches_csv = f"{scratch_dir}/branches"
    run_in_parallel(
        spark,
        lambda: write_targets(tables.targets, targets_csv),
        lambda: write_branches(tables.branches, branches_csv),
    )
    run = run_monthly_pull(
        spark, data_dir, targets_csv, branches_csv, scratch_dir, matchback=matchback
    )
    return run.leads.select(*LEAD_COLUMNS)
