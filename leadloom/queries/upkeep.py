"""Maintenance queries that update a store and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.profiles import UPDATED_FIELDS, enrich_contacts
from leadloom.plans.upkeep import apply_enrichments, retire_converted_prospects
from leadloom.sources.store import StoredTables, create_scratch_store


def stored_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert saved enrichments and return the new or changed profiles with their changed fields."""
    tables = create_scratch_store(spark, data_dir, "profiles")
    changes = apply_enrichments(tables, tables.saved_responses)
    profiles = StoredTables(spark, tables.store).of_people("profiles", changes)
    return enrich_contacts(changes, profiles, ("last_name", *UPDATED_FIELDS))


def open_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove prospects that converted to customers from the store and return the rest."""
    tables = create_scratch_store(spark, data_dir, "prospects")
    retire_converted_prospects(tables)
    return StoredTables(spark, tables.store).prospects.select(
        "prospect_id", "zip", "street"
    )
