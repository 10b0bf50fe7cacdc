"""Reports for tuning match thresholds, the search radius, wanted titles and the revenue floor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    size,
)

from leadloom.functions.text import comma_items, match_key
from leadloom.operators.addresses import PLACE, to_places
from leadloom.operators.industries import join_targets_by_industry
from leadloom.operators.matchback import PROSPECT
from leadloom.operators.radius import (
    PERSON_AND_HQ_ZIP_COLUMNS,
    build_coverage_lookup,
    miles_to_branch,
    join_branches_within_radius,
)
from leadloom.operators.ranking import top_per_group
from leadloom.operators.rows import union_batches
from leadloom.operators.search import (
    deduplicate_contacts,
    aggregate_eligible_cohorts,
    filter_eligible_contacts,
)
from leadloom.operators.titles import build_title_match_lookup, with_target_title_score
from leadloom.plans.screening import build_known_place_index
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables

THRESHOLDS = tuple(range(50, 101, 5))
RADII = (10, 25, 50, 75, 100)

# This sketch size keeps a title's count error below 0.05% of its management level's total.
_MAX_TRACKED_TITLES = 10_000
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def title_threshold_sweep(
    tables: Tables, rules: Rules = DEFAULT_RULES, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the contacts and companies passing each threshold, per target with wanted titles."""
    cohorts = aggregate_eligible_cohorts(
        tables.contacts, tables.companies, "job_title", rules
    )
    cohorts = cohorts.select("company_id", "codes", "job_title", "n_contacts")
    scored = _score_cohorts_by_target(cohorts, tables.targets, min(thresholds))
    # Pre-aggregate both counts to one row per target and score.
    contact_counts = scored.groupBy("target_id", "title_score").agg(
        F.sum("n_contacts").alias("n_contacts")
    )
    company_counts = (
        scored.groupBy("target_id", "company_id")
        .agg(F.max("title_score").alias("title_score"))
        .groupBy("target_id", "title_score")
        .agg(count("*").alias("n_companies"))
    )
    targets_with_titles = tables.targets.where(size(comma_items("titles")) > 0).select(
        "target_id"
    )
    agg_exprs = (
        expr(
            f"coalesce(sum({name}) FILTER (WHERE title_score >= threshold), 0) AS {name}"
        )
        for name in ("n_contacts", "n_companies")
    )
    return (
        union_batches(targets_with_titles, contact_counts, company_counts)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("target_id", "threshold")
        .agg(*agg_exprs)
    )


def near_miss_titles(
    tables: Tables, rules: Rules = DEFAULT_RULES, min_score: int = 60, top_n: int = 20
) -> DataFrame:
    """Return each target's most frequent job titles that score just below the title threshold."""
    cohorts = (
        aggregate_eligible_cohorts(
            tables.contacts, tables.companies, "job_title", rules
        )
        .groupBy("codes", "job_title")
        .agg(F.sum("n_contacts").alias("n_contacts"))
    )
    near_misses = (
        _score_cohorts_by_target(cohorts, tables.targets, min_score)
        .where(col("title_score") < rules.title_threshold)
        .groupBy("target_id", "job_title", "title_score")
        .agg(F.sum("n_contacts").alias("n_contacts"))
    )
    order_by = [desc("n_contacts"), "job_title"]
    return top_per_group(near_misses, ["target_id"], order_by, top_n, "title_rank")


def address_threshold_sweep(
    tables: Tables, rules: Rules = DEFAULT_RULES, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the profiles suppressed as customers or prospects, and those kept, per threshold."""
    place_counts, address_index = run_in_parallel(
        tables.spark,
        lambda: materialize(
            to_places(tables.profiles, "zip", "street").groupBy(*PLACE).count()
        ),
        lambda: build_known_place_index(tables, rules),
    )
    best_scores = (
        address_index.hits(place_counts, min(thresholds), enough=max(thresholds))
        .groupBy(*PLACE)
        .agg(
            expr(f"max(score) FILTER (WHERE kind != '{PROSPECT}') AS customer_score"),
            expr(f"max(score) FILTER (WHERE kind = '{PROSPECT}') AS prospect_score"),
        )
    )

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    def build_row_sql(threshold: int) -> str:
        is_customer = f"customer_score >= {threshold}"
        is_prospect = f"prospect_score >= {threshold}"
        return (
            f"({threshold} AS threshold, {build_count_sql(is_customer)} AS n_customers,"
            f" {build_count_sql(is_prospect)} AS n_prospects,"
            f" {build_count_sql(f'({is_customer} OR {is_prospect}) IS NOT TRUE')} AS n_kept)"
        )

    report_rows = array(*(expr(build_row_sql(threshold)) for threshold in thresholds))
    return (
        place_counts.join(best_scores, PLACE, "left")
        .agg(report_rows.alias("lines"))
        .select(inline("lines"))
    )


def radius_sweep(
    tables: Tables, rules: Rules = DEFAULT_RULES, radii: Sequence[int] = RADII
) -> DataFrame:
    """Count the eligible contacts whose workplace or HQ is within each radius of each branch."""
    coverage = build_coverage_lookup(tables.branches, tables.zip_centroids, max(radii))
    contacts = filter_eligible_contacts(tables.contacts, tables.companies, rules)
    counts_by_distance = (
        join_branches_within_radius(
            contacts.groupBy(*PERSON_AND_HQ_ZIP_COLUMNS).count(), coverage
        )
        .groupBy(
            "branch_id",
            least(*map(miles_to_branch, PERSON_AND_HQ_ZIP_COLUMNS)).alias("miles"),
        )
        .agg(F.sum("count").alias("n"))
    )
    return (
        union_batches(tables.branches.select("branch_id"), counts_by_distance)
        .withColumn("radius_miles", explode(lit(list(radii))))
        .groupBy("branch_id", "radius_miles")
        .agg(
            expr(
                "coalesce(sum(n) FILTER (WHERE miles <= radius_miles), 0) AS n_contacts"
            )
        )
    )


def approx_revenue_quantiles(
    companies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each industry's company count, count below the revenue floor and revenue quantiles."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "revenue", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        companies.where("revenue IS NOT NULL")
        .select(
            explode(comma_items("industry_codes")).alias("industry_code"), "revenue"
        )
        .groupBy("industry_code")
        .agg(
            count("*").alias("n_companies"),
            count_if(col("revenue") < rules.min_revenue).alias("n_below_floor"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_frequent_titles(contacts: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Estimate the titles held by at least ``min_share`` of each management level's contacts.

    Each level is summarized in a fixed-size sketch, regardless of its number of distinct titles.
    """
    titles = (
        deduplicate_contacts(contacts)
        .select("management_level", match_key("job_title").alias("title"))
        .dropna()
    )
    top_k = expr(
        f"approx_top_k(title, {int(1 / min_share) + 1}, {_MAX_TRACKED_TITLES})"
    )
    return (
        titles.groupBy("management_level")
        .agg(count("*").alias("n_people"), top_k.alias("top"))
        .select(
            "management_level", "n_people", inline("top").alias("title", "n_contacts")
        )
        .where(col("n_contacts") >= col("n_people") * min_share)
        .drop("n_people")
    )


def _score_cohorts_by_target(
    cohorts: DataFrame, targets: DataFrame, min_score: int
) -> DataFrame:
    """Join cohorts to targets by industry, keeping title scores of at least ``min_score``."""
    cohorts = materialize(cohorts)
    title_matches = cohorts.join(
        build_title_match_lookup(cohorts, targets, min_score), "job_title"
    )
    scored = with_target_title_score(
        join_targets_by_industry(title_matches, targets), targets
    )
    return scored.where("title_score IS NOT NULL")
