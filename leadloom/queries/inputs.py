"""Queries that read, validate and export the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from leadloom.functions.text import clean_zip
from leadloom.operators import columns, profiles
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.operators.search import reachable
from leadloom.plans import validation
from leadloom.sources import sheets
from leadloom.sources.csv_files import read_leads_csv, write_leads_csv
from leadloom.sources.scratch import materialize, scratch_folder
from leadloom.sources.store import BY_PERSON, create_scratch_store
from leadloom.sources.tables import Tables

_ZIP_COLUMNS = (
    ("branches", "branch_zip"),
    ("companies", "hq_zip"),
    ("contacts", "zip"),
    ("profiles", "zip"),
    ("customer_sites", "service_zip"),
    ("customer_sites", "billing_zip"),
    ("prospects", "zip"),
)


def read_targets_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the targeting sheet through CSV, returning its row order as ``file_order``."""
    path = scratch_folder(spark)
    sheets.write_targets(Tables(spark, data_dir).targets, path, keep_ids=False)
    return sheets.read_targets(spark, path).withColumnRenamed("target_id", "file_order")


def read_branches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the branch list through CSV, preserving its ZIP codes."""
    path = scratch_folder(spark)
    sheets.write_branches(Tables(spark, data_dir).branches, path)
    return sheets.read_branches(spark, path)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the input rows that would drop leads or bypass the matchback."""
    return validation.validate_inputs(Tables(spark, data_dir), scratch_folder(spark))


def normalize_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ZIP value per source column, with its normalized form and row count."""
    tables = Tables(spark, data_dir)
    raw_zips = union_batches(
        *(
            tables[table].selectExpr(
                f"'{table}.{column}' AS source", f"{column} AS raw_zip"
            )
            for table, column in _ZIP_COLUMNS
        )
    )
    return (
        raw_zips.where("raw_zip IS NOT NULL")
        .groupBy("source", "raw_zip")
        .agg(clean_zip("raw_zip").alias("zip"), count("*").alias("n_rows"))
    )


def company_id_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the employer ID from each profile's ``company_text`` and compare to ``company_id``."""
    parsed = columns.company_id_from_text(Tables(spark, data_dir).profiles)
    return parsed.selectExpr(
        "contact_id", "parsed_id", "parsed_id = company_id AS agrees"
    )


def enrich_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of each reachable contact, with all 61 fields unmodified."""
    return _get_reachable_profiles(create_scratch_store(spark, data_dir, *BY_PERSON))


def export_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched records as gzipped CSV and read back a subset of the columns."""
    records = _get_reachable_profiles(Tables(spark, data_dir, verify=True))
    path = scratch_folder(spark)
    write_leads_csv(records, path, compression="gzip")
    return read_leads_csv(spark, path, records.schema).selectExpr(
        *"contact_id job_title street zip company_name direct_phone_do_not_call".split(),
        "array_size(employment_history) AS n_jobs",
        "company_description_list",
    )


def contact_profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts whose profile and search record differ in employer, ZIP, email or job title."""
    tables = Tables(spark, data_dir)
    return profiles.find_profile_conflicts(tables.contacts, tables.profiles)


def _get_reachable_profiles(tables: Tables) -> DataFrame:
    contact_ids = materialize(distinct_keys(reachable(tables.contacts), ["contact_id"]))
    stored_profiles, details = (
        tables.of_people(name, contact_ids) for name in BY_PERSON
    )
    return profiles.with_profile_details(
        profiles.enrich_contacts(contact_ids, stored_profiles), contact_ids, details
    )
