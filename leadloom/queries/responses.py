"""Queries over saved vendor API responses."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.profiles import UPDATED_FIELDS
from leadloom.plans import saved
from leadloom.plans.history import load_profile_history
from leadloom.sources import responses
from leadloom.sources.schemas import PROFILE_FIELDS
from leadloom.sources.scratch import scratch_folder
from leadloom.sources.tables import Tables

_SHOWN_PROFILE_FIELDS = """
    first_name last_name job_title management_level email phone street city zip
    company_id company_name direct_phone_do_not_call mobile_phone_do_not_call
    has_canadian_email within_eu within_california within_canada
""".split()


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as successful, end-of-results or failed, and quarantine the failures."""
    saved_responses = Tables(spark, data_dir).saved_responses
    classified = saved.triage_responses(saved_responses, scratch_folder(spark))
    return classified.select("response_id", "endpoint", "outcome", "n_records")


def flatten_contact_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved contact search responses into one typed row per contact record."""
    saved_responses = Tables(spark, data_dir).saved_responses
    return responses.flatten_contact_responses(saved_responses).drop("fetched_at")


def flatten_intent_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved intent search responses into one typed row per signal."""
    saved_responses = Tables(spark, data_dir).saved_responses
    return responses.flatten_intent_responses(saved_responses).drop("fetched_at")


def flatten_enrich_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved enrichment responses into one typed row per profile."""
    return responses.flatten_enrich_responses(Tables(spark, data_dir).saved_responses)


def first_company_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit from each saved company search response."""
    return responses.extract_first_company_hits(Tables(spark, data_dir).saved_responses)


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after upserting each contact's latest saved enrichment."""
    tables = Tables(spark, data_dir)
    profiles = tables.verified("profiles")
    merged = saved.upsert_profiles(
        profiles, tables.saved_responses, scratch_folder(spark)
    )
    return merged.select("contact_id", *UPDATED_FIELDS, "action")


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying contacts from search results that have no successful enrichment yet."""
    return saved.enrichment_backlog(Tables(spark, data_dir))


def rebuild_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the profile table from saved enrichments and count each profile's non-null fields."""
    saved_responses = Tables(spark, data_dir).saved_responses
    profiles = saved.rebuild_profile_table(saved_responses, scratch_folder(spark))
    not_null_checks = ", ".join(f"{name} IS NOT NULL" for name in PROFILE_FIELDS)
    n_filled_expr = f"size(array_remove(array({not_null_checks}), false)) AS n_filled"
    return profiles.selectExpr(
        "contact_id", "response_id", *_SHOWN_PROFILE_FIELDS, n_filled_expr
    )


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a contact's employer, job and details, with its validity period."""
    return load_profile_history(
        Tables(spark, data_dir).saved_responses, scratch_folder(spark)
    )


def enrichment_spend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily enrichment calls that returned a new contact, and wasted calls by reason."""
    return saved.enrichment_spend_audit(Tables(spark, data_dir))
