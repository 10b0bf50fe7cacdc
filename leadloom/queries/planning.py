"""Queries that allocate the lead budget across branches and industries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import quotas
from leadloom.sources.tables import Tables


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per branch and industry in its region, with its quota and pull type."""
    tables = Tables(spark, data_dir)
    plan = quotas.plan_requests(tables.branches, tables.targets)
    return plan.select("region_id", *quotas.REQUEST_KEY, "pull", "zip", "quota")


def branch_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's share of the budget and the total allotted to its industry quotas."""
    plan = plan_requests(spark, data_dir)
    allotted = plan.groupBy("branch_id").agg(F.sum("quota").alias("allotted"))
    budget_shares = quotas.compute_branch_quotas(Tables(spark, data_dir).branches).drop(
        "branch_zip"
    )
    return budget_shares.join(allotted, "branch_id", "left").fillna({"allotted": 0})


def region_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's targets, with the pull type taken from the region's first target."""
    targets = Tables(spark, data_dir).targets
    return quotas.get_region_targets(targets).join(
        quotas.get_region_pull_types(targets), "region_id"
    )


def region_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's branches with their normalized ZIP code and account manager count."""
    branches = quotas.get_region_branches(Tables(spark, data_dir).branches)
    return branches.select("region_id", "branch_id", "zip", "am_count")
