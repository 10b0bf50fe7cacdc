"""Pagination of search results and page-by-page lead selection."""

from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush, nsmallest
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.ranking import SortOrder, number_rows, top_per_group
from leadloom.rules import DEFAULT_RULES

_LEAD_COLUMNS = [*REQUEST_KEY, "contact_id", "company_id", "title_score"]


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    page_size: int,
    first_page: int = 1,
    pages: int | None = DEFAULT_RULES.max_pages,
) -> DataFrame:
    """Add 1-based ``page`` and ``position`` columns within each search identified by ``keys``.

    Keeps ``pages`` pages starting at ``first_page``; ``None`` keeps all remaining pages.
    """
    if pages is None:
        numbered = number_rows(df, keys, {"place": order})
    else:
        numbered = top_per_group(
            df, keys, order, (first_page - 1 + pages) * page_size, "place"
        )
    paged = numbered.withColumns(
        {
            "page": expr(f"int((place - 1) DIV {page_size} + 1)"),
            "position": expr(f"int((place - 1) % {page_size} + 1)"),
        }
    )
    return paged.where(col("page") >= first_page).drop("place")


def select_leads_by_page(candidates: DataFrame) -> DataFrame:
    """Select the leads to deliver by processing each request's pages in order.

    ``candidates`` holds the eligible people, with ``page``, ``quota``, ``title_score`` and
    whether they are ``deliverable`` after enrichment. After each page, the best queued candidate
    of each company without a lead is considered, up to the remaining quota. A selected candidate
    who is not deliverable is discarded, and the company is retried after the next page.
    ``round_no`` is the page after which a lead was delivered.

    Each page depends on the previous one, so a request is processed as a single group. The page
    limit bounds the group size.
    """
    projected = candidates.select(*_LEAD_COLUMNS, "page", "quota", "deliverable")
    schema = (
        candidates.select(*_LEAD_COLUMNS).schema.toNullable().add("round_no", "integer")
    )
    return projected.groupBy(*REQUEST_KEY).applyInArrow(_select_request_leads, schema)


def _select_request_leads(request: pa.Table) -> pa.Table:
    request = request.sort_by("page")
    quota = request["quota"][0].as_py()
    deliverable = request["deliverable"].to_pylist()
    columns = request.select(
        ["page", "company_id", "title_score", "contact_id"]
    ).to_pydict()
    candidates = zip(*columns.values(), range(len(request)), strict=True)

    company_heaps = defaultdict(list)
    delivered = {}
    for page, page_rows in groupby(candidates, key=itemgetter(0)):
        new_candidates = [
            candidate for candidate in page_rows if candidate[1] not in delivered
        ]
        if not new_candidates:
            continue
        for _, company_id, score, contact_id, row_index in new_candidates:
            heappush(company_heaps[company_id], (-(score or 0), contact_id, row_index))
        top_candidates = (
            (heap[0][1], company_id)
            for company_id, heap in company_heaps.items()
            if heap
        )
        for _, company_id in nsmallest(quota - len(delivered), top_candidates):
            _, _, row_index = heappop(company_heaps[company_id])
            if deliverable[row_index]:
                delivered[company_id] = row_index, page
                del company_heaps[company_id]
        if len(delivered) == quota:
            break
    row_indices = pa.array(
        [row_index for row_index, _ in delivered.values()], pa.int64()
    )
    pages = pa.array([page for _, page in delivered.values()], pa.int32())
    return (
        request.select(_LEAD_COLUMNS).take(row_indices).append_column("round_no", pages)
    )
