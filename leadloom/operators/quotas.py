"""Build one request per branch and industry from the branch list and the targeting sheet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, min_by, when, zeroifnull

from leadloom.functions.text import clean_zip
from leadloom.rules import DEFAULT_RULES

TERRITORY, INTENT = "territory", "intent"
PULL_TYPES = (TERRITORY, INTENT)

REQUEST_KEY = ["branch_id", "target_id"]

# The targeting sheet's code for a territory pull. Any other value means a buying-intent pull.
_TERRITORY_PULL_TYPE = "MHA"

_TARGETING_COLUMNS = (
    "industry",
    "industry_codes",
    "titles",
    "pct",
    "contacts_per_site",
)


def get_region_targets(
    targets: DataFrame, region_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return the targeting criteria of the given regions, or of all regions."""
    return _filter_by_region(targets, region_ids).select(
        "region_id", "target_id", *_TARGETING_COLUMNS
    )


def get_region_branches(
    branches: DataFrame, region_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return the branches of the given regions, or of all regions, with a normalized ``zip``."""
    return _filter_by_region(branches, region_ids).withColumn(
        "zip", clean_zip("branch_zip")
    )


def get_region_pull_types(targets: DataFrame) -> DataFrame:
    """Return each region's ``pull`` type, taken from its first row in the targeting sheet."""
    is_territory = min_by("pull_type", "target_id") == _TERRITORY_PULL_TYPE
    pull_type = when(is_territory, TERRITORY).otherwise(INTENT)
    return (
        _filter_by_region(targets, None)
        .groupBy("region_id")
        .agg(pull_type.alias("pull"))
    )


def total_am_count(branches: DataFrame) -> DataFrame:
    """Sum account managers over all branches into one row, including regions without targets."""
    return branches.agg(zeroifnull(F.sum("am_count")).alias("total_am_count"))


def compute_branch_quotas(
    branches: DataFrame, budget: int = DEFAULT_RULES.budget
) -> DataFrame:
    """Add ``branch_quota``, the branch's unrounded share of the budget by headcount."""
    total = col("total_am_count")
    with_total = branches.withColumn(
        "total_am_count", total_am_count(branches).scalar()
    )
    return with_total.withColumn(
        "branch_quota", when(total > 0, col("am_count") / total * budget)
    )


def compute_industry_quotas(branch_targets: DataFrame) -> DataFrame:
    """Add ``quota``: the target's percentage of ``branch_quota``, rounded down; 0 if invalid.

    Percentages are not normalized and remainders are not redistributed. The order of the
    floating-point operations is part of the business rule, as reordering can shift a quota by one.
    """
    raw_quota = col("pct") * col("branch_quota") / 100
    is_valid = (raw_quota > 0) & (raw_quota < float("inf"))
    return branch_targets.withColumn(
        "quota", when(is_valid, floor(raw_quota)).otherwise(0)
    )


def plan_requests(
    branches: DataFrame,
    targets: DataFrame,
    budget: int = DEFAULT_RULES.budget,
    region_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Join each branch to the targets of its region, adding ``pull`` and ``quota``.

    Zero quotas are included. Quotas are based on the headcount of all branches, regardless of
    which regions are selected.
    """
    branch_targets = (
        get_region_branches(compute_branch_quotas(branches, budget), region_ids)
        .join(get_region_targets(targets), "region_id")
        .join(get_region_pull_types(targets), "region_id")
    )
    return compute_industry_quotas(branch_targets).select(
        "region_id", *REQUEST_KEY, "pull", "zip", "quota", *_TARGETING_COLUMNS
    )


def _filter_by_region(df: DataFrame, region_ids: Iterable[int] | None) -> DataFrame:
    region = col("region_id")
    return df.where(
        region.isNotNull() if region_ids is None else region.isin(list(region_ids))
    )
