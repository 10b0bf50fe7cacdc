"""Lead selection from usable candidates. ``keys`` are the columns that identify a request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, zeroifnull

from leadloom.operators.ranking import SortOrder, number_rows, top_per_group
from leadloom.operators.rows import distinct_keys
from leadloom.rules import COMPANY_ORDERS


def rank_within_company(
    candidates: DataFrame, keys: Sequence[str], orders: Sequence[str] = ("score",)
) -> DataFrame:
    """Rank candidates per request and company, adding an ``<order>_rank`` column for each order."""
    rank_specs = {f"{order}_rank": _company_order(order) for order in orders}
    return number_rows(candidates, [*keys, "company_id"], rank_specs)


def select_top_per_company(
    candidates: DataFrame,
    keys: Sequence[str],
    n: int | Column = 1,
    order: str = "score",
) -> DataFrame:
    """Keep the top ``n`` candidates per request and company, numbered by ``company_rank``."""
    partition_keys = [*keys, "company_id"]
    return top_per_group(
        candidates, partition_keys, _company_order(order), n, "company_rank"
    )


def take_quota(
    candidates: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    max_quota: int | None = None,
) -> DataFrame:
    """Keep each request's first ``quota`` candidates in vendor order, numbered by ``pick``.

    The result includes the columns of ``requests``. Pass ``max_quota``, if known, to avoid the
    Spark job that computes it.
    """
    # Unlike a column, a constant limit lets Spark drop nearly all candidates before the shuffle.
    if max_quota is None:
        (max_quota,) = requests.agg(zeroifnull(F.max("quota"))).first()
    top_candidates = top_per_group(candidates, keys, ["contact_id"], max_quota, "pick")
    return top_candidates.join(requests, list(keys)).where("pick <= quota")


def exclude_served_companies(
    candidates: DataFrame, served: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop candidates whose company has already supplied a lead for the same request."""
    return candidates.join(served, [*keys, "company_id"], "left_anti").select(
        *candidates.columns
    )


def runners_up(
    candidates: DataFrame, selected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return unselected candidates; ``company_served`` flags those with a selected colleague."""
    company_keys = [*keys, "company_id"]
    served = distinct_keys(selected, company_keys).withColumn(
        "company_served", lit(True)
    )
    unselected = candidates.join(selected, [*keys, "contact_id"], "left_anti")
    flagged = unselected.join(served, company_keys, "left").fillna(
        {"company_served": False}
    )
    return flagged.select(*candidates.columns, "company_served")


def _company_order(order: str) -> SortOrder:
    if order not in COMPANY_ORDERS:
        raise ValueError(f"order must be one of {COMPANY_ORDERS}")
    return (
        [desc("title_score"), "contact_id"]
        if order == "score"
        else [desc("contact_id")]
    )
