"""Warm leads derived from existing customers: their other locations and former employees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    when,
)

from leadloom.functions.text import clean_zip, match_key
from leadloom.operators.matchback import CUSTOMER_KINDS, PROSPECT, has_address_hit
from leadloom.operators.radius import build_coverage_lookup
from leadloom.operators.rows import distinct_keys
from leadloom.operators.search import filter_eligible_contacts, reachable
from leadloom.plans.screening import with_known_place_hits
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables


def customer_expansion_sites(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the unserved locations of companies with a served one, each with a contact to call.

    A location groups a company's profiles by ZIP, for ZIPs with a centroid. It is served if any
    profile matches a customer address. ``contact_id`` is the lowest eligible, reachable contact ID
    not at a prospect address, and ``branch_id`` is the nearest branch in range; either may be null.
    """
    employees, callable_ids = _get_employees_and_callable_ids(tables, rules)
    candidate_id = when(col("is_callable") & ~col("is_prospect"), col("contact_id"))
    locations = materialize(
        employees.join(
            callable_ids.withColumn("is_callable", lit(True)), "contact_id", "left"
        )
        .groupBy("company_id", "zip")
        .agg(
            count("*").alias("n_people"),
            bool_or("is_customer").alias("is_served"),
            bool_or("is_prospect").alias("is_prospect"),
            F.min(candidate_id).alias("contact_id"),
        )
        .join(tables.zip_centroids, "zip", "left_semi")
    )
    served_counts = (
        locations.where("is_served")
        .groupBy("company_id")
        .agg(count("*").alias("n_served"))
    )
    coverage = build_coverage_lookup(
        tables.branches, tables.zip_centroids, rules.radius_miles
    )
    output_cols = ("n_served", "n_people", "is_prospect", "contact_id", "branch_id")
    return (
        locations.where("NOT is_served")
        .join(materialize(served_counts), "company_id")
        .join(coverage.selectExpr("zip", "branches[0] AS branch_id"), "zip", "left")
        .select("company_id", "zip", *output_cols)
    )


def former_customer_staff(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return eligible, reachable contacts who moved from a customer to a non-customer company.

    A company is a customer if any of its employees matches a customer address. A past job counts
    only if its company name resolves to exactly one company. Contacts at a prospect address are
    excluded. ``former_company_id`` and ``left_year`` come from the latest qualifying job.
    """
    employees, callable_ids = _get_employees_and_callable_ids(tables, rules)
    customers = materialize(
        distinct_keys(employees.where("is_customer"), ["company_id"])
    )
    customer_names = materialize(
        tables.companies.groupBy(match_key("company_name").alias("name"))
        .agg(expr("if(count(*) = 1, min(company_id), NULL) AS company_id"))
        .join(customers, "company_id", "left_semi")
        .withColumnRenamed("company_id", "former_id")
    )
    non_customer_employees = employees.where("NOT is_prospect").join(
        customers, "company_id", "left_anti"
    )
    candidate_ids = materialize(
        callable_ids.join(non_customer_employees, "contact_id", "left_semi")
    )
    return (
        tables.profiles.join(candidate_ids, "contact_id", "left_semi")
        .withColumn("job", explode("employment_history"))
        .withColumn("name", match_key("job.company_name"))
        .join(customer_names, "name")
        .groupBy("contact_id", "company_id", "job_title", "email", "phone")
        .agg(
            expr("max_by(former_id, (job.to_year, ~former_id)) AS former_company_id"),
            F.max("job.to_year").alias("left_year"),
            size(collect_set("former_id")).cast("bigint").alias("n_former"),
        )
    )


def _get_employees_and_callable_ids(tables: Tables, rules: Rules) -> list[DataFrame]:
    """Return employee profiles with matchback flags, and the eligible, reachable contact IDs."""

    def flag_employees() -> DataFrame:
        employed = tables.profiles.where("company_id IS NOT NULL")
        addresses = employed.select("contact_id", "company_id", "street", "zip")
        return with_known_place_hits(addresses, tables, rules).select(
            "contact_id",
            "company_id",
            clean_zip("zip").alias("zip"),
            has_address_hit(*CUSTOMER_KINDS).alias("is_customer"),
            has_address_hit(PROSPECT).alias("is_prospect"),
        )

    eligible = filter_eligible_contacts(
        reachable(tables.contacts), tables.companies, rules
    )
    return run_in_parallel(
        tables.spark, flag_employees, lambda: materialize(eligible.select("contact_id"))
    )
