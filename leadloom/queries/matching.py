"""Fuzzy matching of titles and addresses, and the matchback built on it."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import addresses, clusters, columns, matchback, titles
from leadloom.operators.rows import union_batches
from leadloom.plans import customers, prospects, screening
from leadloom.sources.store import create_scratch_store
from leadloom.sources.tables import Tables


def token_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct job title against every target title, from 0 to 100."""
    tables = Tables(spark, data_dir)
    return titles.score_all_titles(tables.contacts, tables.targets)


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose job title fuzzy-matches a target title in any region."""
    tables = Tables(spark, data_dir)
    matched = titles.match_any_wanted_title(tables.contacts, tables.targets)
    return matched.select(
        "contact_id", "job_title", "wanted_title", "title_score"
    ).distinct()


def flag_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer site's billing address matches its service address."""
    address_cols = ("service_address", "billing_address")
    sites = Tables(spark, data_dir).customer_sites.select("customer_id", *address_cols)
    return columns.flag_address_matches(sites, *address_cols)


def address_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of enriched contacts and prospects whose addresses fuzzy-match."""
    tables = Tables(spark, data_dir)
    contact_places = addresses.to_places(tables.profiles, "zip", "street", "contact_id")
    prospect_places = matchback.get_prospect_places(tables.prospects).distinct()
    pairs = addresses.address_match_pairs(contact_places, prospect_places)
    return pairs.select("contact_id", "prospect_id", "zip", "score")


def customers_in_lead_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer sites whose service or billing ZIP matches an enriched contact's ZIP."""
    tables = create_scratch_store(spark, data_dir, "customer_sites")
    return screening.customers_near(tables, tables.profiles)


def prospects_in_lead_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects whose ZIP matches an enriched contact's ZIP."""
    tables = create_scratch_store(spark, data_dir, "prospects")
    return screening.prospects_near(tables, tables.profiles)


def suppress_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched contacts that do not match a known prospect's address."""
    tables = Tables(spark, data_dir)
    return _select_address_columns(
        matchback.suppress_prospects(tables.profiles, tables.prospects)
    )


def suppress_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched contacts that do not match a customer's service or billing address."""
    tables = Tables(spark, data_dir)
    return _select_address_columns(
        matchback.suppress_customers(tables.profiles, tables.customer_sites)
    )


def matchback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which matchback pass, if any, would suppress each enriched contact."""
    return customers.audit_matchback(Tables(spark, data_dir))


def doubtful_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts suppressed only by a low-confidence address match, with it, for review."""
    return customers.doubtful_suppressions(Tables(spark, data_dir))


def converted_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects that have converted to customers, based on address matching."""
    return customers.converted_prospects(Tables(spark, data_dir))


def customer_intent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that show buying intent, which the lead pull would silently suppress."""
    return customers.customer_intent_alerts(Tables(spark, data_dir))


def link_customers_to_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each customer to a vendor company record by address, adding industries and revenue."""
    return customers.link_customers_to_companies(Tables(spark, data_dir))


def prospect_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contact to call, their company's buying intent and a branch per open prospect."""
    return prospects.prospect_call_list(Tables(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer and prospect address variants that refer to the same location."""
    tables = Tables(spark, data_dir)
    places = union_batches(
        matchback.get_customer_places(tables.customer_sites),
        matchback.get_prospect_places(tables.prospects),
    )
    return clusters.address_clusters(places)


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts that share an email, or a name and phone, to avoid buying duplicates."""
    return clusters.duplicate_contact_clusters(Tables(spark, data_dir).contacts)


def _select_address_columns(profiles: DataFrame) -> DataFrame:
    normalized = columns.normalize_zips(profiles, ["zip"])
    return normalized.select("contact_id", "company_id", "street", "zip")
