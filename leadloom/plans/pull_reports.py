"""Reports on a pull: fulfilment, the selection funnel, shared leads and available supply."""

import operator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    size,
    sort_array,
)

from leadloom.operators.quotas import REQUEST_KEY
from leadloom.plans.pull import LeadPull


def build_fulfilment_report(plan: DataFrame, leads: DataFrame) -> DataFrame:
    """Count requested and delivered leads per branch and target, including zero quotas."""
    plan_with_counts = plan.join(
        leads.groupBy(*REQUEST_KEY).count(), REQUEST_KEY, "left"
    )
    return plan_with_counts.selectExpr(
        "region_id",
        *REQUEST_KEY,
        "pull",
        "industry",
        "industry_codes",
        "quota AS requested",
        "coalesce(count, 0) AS delivered",
        "requested - delivered AS shortfall",
    )


def build_selection_funnel(pull: LeadPull) -> DataFrame:
    """Count the contacts remaining per request after the search and after each check."""
    cumulative_checks = accumulate(
        pull.tests.values(), operator.and_, initial=lit(True)
    )
    stages = dict(
        zip(
            [f"n_{name}" for name in ("found", *pull.tests)],
            cumulative_checks,
            strict=True,
        )
    )
    *_, final_stage = stages
    counts = (
        pull.candidates.groupBy(*REQUEST_KEY, "company_id")
        .agg(*(count_if(condition).alias(stage) for stage, condition in stages.items()))
        .groupBy(*REQUEST_KEY)
        .agg(
            *(F.sum(stage).alias(stage) for stage in stages),
            count_if(col(final_stage) > 0).alias("n_winners"),
        )
    )
    return (
        pull.requests.select(*REQUEST_KEY, "pull", "quota")
        .join(counts, REQUEST_KEY, "left")
        .fillna(0, [*stages, "n_winners"])
        .withColumn("n_leads", least("n_winners", "quota"))
    )


def find_shared_leads(leads: DataFrame) -> DataFrame:
    """Return the contacts that are leads for multiple requests, with their branch ids."""
    return (
        leads.groupBy("contact_id", "company_id")
        .agg(
            count("*").alias("n_requests"),
            size(collect_set("region_id")).cast("bigint").alias("n_regions"),
            sort_array(collect_set("branch_id")).alias("branch_ids"),
        )
        .where("n_requests > 1")
    )


def compute_request_supply(pull: LeadPull) -> DataFrame:
    """Return each request's ``quota`` and ``supply``, the number of contacts that could fill it."""
    supply = pull.winners().groupBy(*REQUEST_KEY).agg(count("*").alias("supply"))
    quotas = pull.requests.select(*REQUEST_KEY, "quota")
    return quotas.join(supply, REQUEST_KEY, "left").fillna({"supply": 0})
