"""Search queries over the contact directory and intent signals."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import companies, intent, search
from leadloom.operators.industries import join_targets_by_industry
from leadloom.operators.quotas import INTENT, REQUEST_KEY, TERRITORY
from leadloom.operators.radius import compute_branch_coverage
from leadloom.plans import accounts, markets, paged
from leadloom.plans.pull import LeadPull
from leadloom.sources.tables import Tables

_CANDIDATE_COLUMNS = [*REQUEST_KEY, "contact_id", "company_id", "job_title"]


def eligible_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US operations managers and above that meet the accuracy and revenue thresholds."""
    tables = Tables(spark, data_dir)
    return search.filter_eligible_contacts(tables.contacts, tables.companies).select(
        "contact_id",
        "company_id",
        "job_title",
        "management_level",
        "accuracy_score",
        "revenue",
    )


def reachable_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated contacts for which the vendor has an email or a mobile number."""
    contacts = search.deduplicate_contacts(
        search.reachable(Tables(spark, data_dir).contacts)
    )
    return contacts.select("contact_id", "company_id", "has_email", "has_mobile_phone")


def companies_in_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each target to the companies in any of its industries."""
    tables = Tables(spark, data_dir)
    matches = join_targets_by_industry(
        search.prepare_employers(tables.companies), tables.targets
    )
    return matches.select("target_id", "company_id", "n_shared")


def branch_zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP codes within each branch's search radius."""
    tables = Tables(spark, data_dir)
    return compute_branch_coverage(tables.branches, tables.zip_centroids)


def contacts_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts whose workplace or company headquarters is within each branch's radius."""
    return markets.find_contacts_within_radius(Tables(spark, data_dir))


def territory_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible contacts in each territory request's industry and branch radius."""
    return LeadPull(Tables(spark, data_dir), pulls=[TERRITORY]).found.select(
        *_CANDIDATE_COLUMNS
    )


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each search's results using the vendor's page sizes and page limit."""
    candidates = LeadPull(Tables(spark, data_dir)).found
    pages = paged.paginate_search_results(
        candidates.select(*REQUEST_KEY, "pull", "company_id", "contact_id")
    )
    return pages.select(
        *REQUEST_KEY, "pull", "company_id", "page", "position", "contact_id"
    )


def account_criteria_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts and companies that match each account list row."""
    return accounts.account_criteria_matches(Tables(spark, data_dir))


def resolve_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name to a vendor ID, preferring a company in the given industry."""
    tables = Tables(spark, data_dir)
    resolved = companies.resolve_company_ids(tables.company_lookups, tables.companies)
    return resolved.drop("company_name", "industry")


def fuzzy_company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company by fuzzy name matching for lookups that have no exact match."""
    tables = Tables(spark, data_dir)
    resolved = companies.resolve_company_ids(tables.company_lookups, tables.companies)
    unresolved = resolved.where("company_id IS NULL").select("row_num", "company_name")
    suggestions = companies.suggest_companies(unresolved, tables.companies)
    return suggestions.select("row_num", "company_id", "score")


def qualifying_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intent signals that meet the campaign's topic, strength and date criteria."""
    return intent.qualifying_signals(Tables(spark, data_dir).intent_signals).drop(
        "published_at"
    )


def top_request_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring signals from nearby US companies for each intent request."""
    signals = LeadPull(Tables(spark, data_dir), pulls=[INTENT]).signals
    return signals.select(
        *REQUEST_KEY, "signal_id", "company_id", "signal_score", "signal_rank"
    )


def intent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each intent request's top signals by company."""
    signals = LeadPull(Tables(spark, data_dir), pulls=[INTENT]).signals
    return intent.summarize_interest(
        signals, *REQUEST_KEY, "company_id", "company_name"
    )


def intent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying contacts at companies with buying intent for each intent request."""
    return LeadPull(Tables(spark, data_dir), pulls=[INTENT]).found.select(
        *_CANDIDATE_COLUMNS
    )


def weekly_intent_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks when a company's signal count for a topic spikes above its baseline."""
    return intent.detect_weekly_surges(Tables(spark, data_dir).intent_signals)
