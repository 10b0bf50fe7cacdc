"""Reports on branch market coverage, overlap and gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    sort_array,
    try_divide,
)

from leadloom.functions.text import clean_zip
from leadloom.operators.matchback import matchback_status
from leadloom.operators.quotas import REQUEST_KEY, plan_requests
from leadloom.operators.radius import (
    build_coverage_lookup,
    miles_to_branch,
    nearest_covering_branch,
    with_nearby_branches,
    with_nearest_branch,
    join_branches_within_radius,
)
from leadloom.operators.rows import distinct_keys
from leadloom.operators.search import (
    deduplicate_contacts,
    aggregate_eligible_cohorts,
    filter_eligible_contacts,
    prepare_employers,
    meets_revenue_floor,
    meets_contact_criteria,
    route_to_requests,
    filter_qualified_contacts,
    with_employer,
)
from leadloom.plans.screening import (
    build_known_place_index,
    with_matchback_hits,
    with_screening_fields,
)
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def find_contacts_within_radius(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return branch-contact pairs within the radius, with ``miles`` and ZIP source ``near_by``."""
    contacts = with_employer(deduplicate_contacts(tables.contacts), tables.companies)
    return (
        join_branches_within_radius(contacts, _build_branch_lookup(tables, rules))
        .withColumns({"own": miles_to_branch("zip"), "hq": miles_to_branch("hq_zip")})
        .selectExpr(
            "branch_id",
            "contact_id",
            "CASE WHEN hq IS NULL THEN 'person' WHEN own IS NULL THEN 'hq' ELSE 'both' END near_by",
            "least(own, hq) AS miles",
        )
    )


def assign_nearest_branch(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each eligible contact the nearest of its ``n_branches`` covering branches, if any."""
    contacts = filter_eligible_contacts(tables.contacts, tables.companies, rules)
    return (
        with_nearby_branches(contacts, _build_branch_lookup(tables, rules))
        .withColumn("nearest", nearest_covering_branch())
        .selectExpr(
            "contact_id",
            "nearest.branch_id",
            "nearest.miles",
            "bigint(size(branch_ids)) AS n_branches",
        )
    )


def territory_overlap(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return market sizes and Jaccard similarity for branch pairs that share eligible contacts.

    Contacts are first aggregated by their set of covering branches. Pairs are generated from those
    sets, whose number depends on geography rather than on the size of the directory.
    """
    branch_set_counts = materialize(
        _aggregate_workplaces(tables, rules)
        .groupBy(sort_array("branch_ids").alias("branch_ids"))
        .agg(F.sum("n_contacts").alias("n"))
    )
    exploded = branch_set_counts.select(
        "*", posexplode("branch_ids").alias("at", "branch_a")
    )
    later_branches = expr("slice(branch_ids, at + 2, size(branch_ids))")
    market_sizes = exploded.groupBy("branch_a").agg(F.sum("n").alias("n_a"))
    return (
        exploded.withColumn("branch_b", explode(later_branches))
        .groupBy("branch_a", "branch_b")
        .agg(F.sum("n").alias("n_shared"))
        .join(market_sizes, "branch_a")
        .join(market_sizes.toDF("branch_b", "n_b"), "branch_b")
        .select("branch_a", "branch_b", "n_a", "n_b", "n_shared")
        .withColumn("overlap", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def uncovered_markets(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ZIPs with eligible contacts that no branch covers, each with its nearest branch."""
    uncovered_zips = (
        _aggregate_workplaces(tables, rules)
        .where("size(branch_ids) = 0")
        .join(tables.zip_centroids, "zip", "left_semi")
        .groupBy("zip")
        .agg(F.sum("n_contacts").alias("n_contacts"), count("*").alias("n_companies"))
    )
    return with_nearest_branch(uncovered_zips, tables.branches, tables.zip_centroids)


def find_uncovered_companies(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return companies with an eligible contact and an uncovered HQ ZIP, with its centroid."""
    qualified_companies = distinct_keys(
        tables.contacts.where(meets_contact_criteria(rules)), ["company_id"]
    )
    return (
        prepare_employers(tables.companies)
        .where(meets_revenue_floor(rules))
        .withColumnRenamed("hq_zip", "zip")
        .join(_build_branch_lookup(tables, rules), "zip", "left_anti")
        .join(tables.zip_centroids, "zip")
        .join(qualified_companies, "company_id")
        .select("company_id", "lat", "lon")
    )


def market_penetration(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count enriched contacts per branch and target, split into customers, prospects and new."""
    qualified = with_screening_fields(
        filter_qualified_contacts(tables.contacts, rules), tables.profiles
    )
    enriched = (
        with_employer(qualified.where("has_profile"), tables.companies)
        .where(meets_revenue_floor(rules))
        .select("zip", "hq_zip", "codes", "street", "street_zip")
    )
    contacts, address_index, branch_lookup, plan = run_in_parallel(
        tables.spark,
        lambda: materialize(enriched),
        lambda: build_known_place_index(tables, rules),
        lambda: _build_branch_lookup(tables, rules),
        lambda: materialize(
            plan_requests(tables.branches, tables.targets, rules.budget)
        ),
    )
    cohorts = (
        with_matchback_hits(contacts, address_index, rules)
        .groupBy("zip", "hq_zip", "codes", matchback_status().alias("status"))
        .count()
    )
    status_by_column = {
        "n_customers": "customer",
        "n_prospects": "prospect",
        "n_new": "new",
    }
    counts = (
        route_to_requests(cohorts, plan, branch_lookup)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.sum("count").alias("n_people"),
            *(
                expr(f"sum(count) FILTER (WHERE status = '{status}') AS {name}")
                for name, status in status_by_column.items()
            ),
        )
    )
    return (
        plan.select(*REQUEST_KEY)
        .join(counts, REQUEST_KEY, "left")
        .fillna(0, ["n_people", *status_by_column])
        .withColumn("customer_share", try_divide("n_customers", "n_people"))
    )


def approx_market_reach(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate the distinct contacts and companies covered per branch, per region and overall.

    HyperLogLog sketches are built per branch and merged for larger areas, which avoids rescanning
    the contacts.
    """
    metrics = {"n_contacts": "contact_id", "n_companies": "company_id"}
    contacts = filter_eligible_contacts(tables.contacts, tables.companies, rules)
    return (
        join_branches_within_radius(contacts, _build_branch_lookup(tables, rules))
        .groupBy("branch_id")
        .agg(
            *(
                hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
                for name, column in metrics.items()
            )
        )
        .join(tables.branches, "branch_id")
        .selectExpr(
            "stack(3, 'branch', branch_id, 'region', region_id, 'all', 0L) AS (level, area_id)",
            *metrics,
        )
        .where("area_id IS NOT NULL")
        .groupBy("level", "area_id")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics)
        )
    )


def _build_branch_lookup(tables: Tables, rules: Rules) -> DataFrame:
    return build_coverage_lookup(
        tables.branches, tables.zip_centroids, rules.radius_miles
    )


def _aggregate_workplaces(tables: Tables, rules: Rules) -> DataFrame:
    """Count eligible contacts per company and ``zip``, and add the branches that cover them."""
    zip_code = clean_zip("zip").alias("zip")
    cohorts = aggregate_eligible_cohorts(
        tables.contacts, tables.companies, zip_code, rules
    )
    return with_nearby_branches(cohorts, _build_branch_lookup(tables, rules))
