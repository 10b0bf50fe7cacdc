"""Allocation of budget and companies among competing requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    first,
    least,
    lit,
    row_number,
    zeroifnull,
)

from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.ranking import SortOrder, top_per_group
from leadloom.sources.scratch import materialize

_PASSES_PER_CHECKPOINT = 4


def reallocate_unused_quota(requests: DataFrame, budget: int) -> DataFrame:
    """Add ``granted`` to requests that have a ``quota`` and a ``supply`` of companies.

    Each request is first granted its quota, capped at its supply. The remaining budget is then
    distributed round-robin, largest quota first, among the requests with unused supply.
    """
    base_grants = materialize(requests.withColumn("granted", least("quota", "supply")))
    (total_granted,) = base_grants.agg(zeroifnull(F.sum("granted"))).first()
    remaining_budget = max(budget - total_granted, 0)
    # Round-robin as a top-k query: emit one row per round in which a request could take a lead.
    extra_grants = (
        base_grants.where(f"least(supply - granted, {remaining_budget}) > 0")
        .withColumn(
            "turn",
            expr(f"explode(sequence(1, least(supply - granted, {remaining_budget})))"),
        )
        .orderBy("turn", desc("quota"), *REQUEST_KEY)
        .limit(remaining_budget)
        .groupBy(*REQUEST_KEY)
        .agg(count("*").alias("extra"))
    )
    grants = base_grants.join(extra_grants, REQUEST_KEY, "left")
    return grants.withColumn("granted", expr("granted + coalesce(extra, 0)")).drop(
        "extra"
    )


def allocate_exclusively(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Greedily accept offers by title score, within quota and at most once per company.

    An offer is a request's best contact at one company. A request can lose no more companies than
    the other requests' quotas allow, so only its top N offers matter, where N is the total quota.
    This bounds the offers per request by the budget, and a company has at most one per request.
    Offers are then resolved in parallel passes, with the same result as sequential processing.
    """
    (total_quota,) = requests.agg(zeroifnull(F.sum("quota"))).first()
    top_offers = top_per_group(
        offers, REQUEST_KEY, _offer_priority_order(), total_quota, "place"
    )
    quotas = requests.select(*REQUEST_KEY, "quota", lit(False).alias("accepted"))
    candidates = materialize(top_offers.drop("place").join(quotas, REQUEST_KEY))
    while not candidates.where("NOT accepted").isEmpty():
        for _ in range(_PASSES_PER_CHECKPOINT):
            candidates = _run_allocation_pass(candidates)
        candidates = materialize(candidates)
    return candidates.select(*offers.columns)


def _offer_priority_order() -> SortOrder:
    return [desc_nulls_last("title_score"), "contact_id", *REQUEST_KEY]


def _run_allocation_pass(candidates: DataFrame) -> DataFrame:
    """Accept each offer that ranks first for its company and within its request's quota.

    Drop that company's other offers, and the pending offers of requests whose quota is filled.
    """
    request_window = Window.partitionBy(*REQUEST_KEY)
    company_window = Window.partitionBy("company_id").orderBy(*_offer_priority_order())
    within_quota = row_number().over(
        request_window.orderBy(*_offer_priority_order())
    ) <= col("quota")
    has_capacity = count_if("accepted").over(request_window) < col("quota")
    is_top_offer = row_number().over(company_window) == 1
    is_allocated = first("fits").over(company_window)
    return (
        candidates.withColumns({"fits": within_quota, "has_room": has_capacity})
        .where("accepted OR has_room")
        .withColumns({"leads": is_top_offer, "accepted": is_allocated})
        .where("leads OR NOT accepted")
        .select(*candidates.columns)
    )
