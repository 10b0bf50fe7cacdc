import random
from collections import Counter

import pytest

from leadloom.operators.allocation import allocate_exclusively, reallocate_unused_quota
from leadloom.operators.paging import select_leads_by_page
from leadloom.queries.planning_sql import OPEN_REQUESTS
from leadloom.queries.selection import exclusive_lead_allocation
from leadloom.queries.selection_sql import RANKED_CANDIDATES
from tests import plain

REQUEST_SCHEMA = "branch_id bigint, target_id bigint"
OFFER_SCHEMA = (
    f"{REQUEST_SCHEMA}, contact_id bigint, company_id bigint, title_score int"
)


def allocate_sequentially(offers, quotas):
    accepted = []
    allocated_companies = set()
    accepted_counts = Counter()
    for offer in sorted(
        offers, key=lambda o: (o[4] is None, -(o[4] or 0), o[2], o[0], o[1])
    ):
        request, company = offer[:2], offer[3]
        if (
            company not in allocated_companies
            and accepted_counts[request] < quotas[request]
        ):
            accepted.append(offer)
            allocated_companies.add(company)
            accepted_counts[request] += 1
    return sorted(accepted)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_parallel_allocation_matches_sequential_allocation(spark, seed):
    rng = random.Random(seed)
    quotas = {(1, 1): 4, (1, 2): 1, (2, 1): 3, (3, 3): 5}
    offers = [
        (
            *request,
            10 * company + rng.randrange(2),
            company,
            rng.choice([100, 100, 80, None]),
        )
        for request in quotas
        for company in rng.sample(range(40), 3 if request == (3, 3) else 30)
    ]
    rows = [(*request, quota) for request, quota in quotas.items()]
    requests_df = plain.create_df(spark, rows, f"{REQUEST_SCHEMA}, quota bigint")
    offers_df = plain.create_df(spark, offers, OFFER_SCHEMA)
    accepted_df = allocate_exclusively(offers_df, requests_df)
    assert plain.rows(accepted_df) == allocate_sequentially(offers, quotas)


def test_monthly_exclusive_allocation_matches_sequential_allocation(spark, data_dir):
    sql = f"""
        SELECT branch_id, target_id, contact_id, company_id, title_score, quota
        FROM ({RANKED_CANDIDATES}) JOIN ({OPEN_REQUESTS}) USING (branch_id, target_id)
        WHERE score_rank = 1"""
    offers = list(plain.bag(plain.run_sql(data_dir, sql)))
    expected = allocate_sequentially(
        [offer[:5] for offer in offers], {o[:2]: o[5] for o in offers}
    )
    assert plain.rows(exclusive_lead_allocation(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("budget", "granted"),
    [
        (5, [2, 3, 3, 1]),
        (9, [2, 3, 3, 1]),
        (11, [2, 4, 4, 1]),
        (13, [3, 4, 5, 1]),
        (99, [9, 4, 9, 1]),
    ],
)
def test_unused_quota_is_reallocated_round_robin_largest_quota_first(
    spark, budget, granted
):
    requests_df = plain.create_df(
        spark,
        [(1, 1, 2, 9), (2, 1, 3, 4), (3, 1, 3, 9), (4, 1, 5, 1)],
        f"{REQUEST_SCHEMA}, quota bigint, supply bigint",
    )
    allocations = plain.rows(
        reallocate_unused_quota(requests_df, budget), "branch_id", "granted"
    )
    assert [amount for _, amount in allocations] == granted


@pytest.mark.parametrize(
    ("later_page", "delivered"),
    [
        pytest.param([], [(3, 1)], id="the reserve waits when pages run out"),
        pytest.param(
            [(4, 20, 100, 2, True)], [(3, 1)], id="served companies bring no turn"
        ),
        pytest.param(
            [(4, 30, 100, 3, True)], [(1, 3), (3, 1)], id="the reserve gets its turn"
        ),
    ],
)
def test_replacing_suppressed_lead_requires_another_page(spark, later_page, delivered):
    first_page = [(1, 10, 80, 1, True), (2, 10, 100, 1, False), (3, 20, 90, 1, True)]
    candidates_df = plain.create_df(
        spark,
        [(1, 1, *candidate, 2) for candidate in first_page + later_page],
        f"{OFFER_SCHEMA}, page int, deliverable boolean, quota bigint",
    )
    assert (
        plain.rows(select_leads_by_page(candidates_df), "contact_id", "round_no")
        == delivered
    )
