import pytest

from leadloom.operators import quotas
from tests import plain


@pytest.fixture
def branches(table):
    return table(
        "branches",
        dict(branch_id=1, region_id=1, branch_zip="2134", am_count=11),
        dict(branch_id=2, region_id=2, am_count=3),
        dict(branch_id=3, am_count=1),
        dict(branch_id=4, region_id=1),
    )


def test_quotas_round_down_in_specified_order(table, branches):
    targets = table("targets", dict(target_id=1, region_id=1, pct=15.0))
    assert plain.rows(
        quotas.plan_requests(branches, targets), "branch_id", "quota"
    ) == [
        (1, 219),
        (4, 0),
    ]


def test_invalid_percentages_yield_zero_quota(table, branches):
    percentages = [None, -5.0, float("nan"), float("inf")]
    rows = (
        dict(target_id=n, region_id=1, pct=pct) for n, pct in enumerate(percentages)
    )
    plan = quotas.plan_requests(branches, table("targets", *rows))
    assert set(plain.column(plan, "quota")) == {0}


def test_branch_quota_is_null_without_account_managers(table):
    branch_quotas = quotas.compute_branch_quotas(
        table("branches", dict(branch_id=1, am_count=0))
    )
    assert plain.rows(branch_quotas, "total_am_count", "branch_quota") == [(0, None)]


def test_region_filter_does_not_change_quotas(table, branches):
    targets = table(
        "targets", *(dict(target_id=n, region_id=n, pct=100.0) for n in (1, 2))
    )
    plan = quotas.plan_requests(branches, targets, budget=150, region_ids=[2])
    assert plain.rows(plan, "branch_id", "quota") == [(2, 30)]
    assert plain.column(quotas.get_region_targets(targets, [1]), "target_id") == [1]
    assert plain.column(quotas.get_region_branches(branches, []), "branch_id") == []


def test_first_target_row_determines_region_pull_type(table):
    pull_types = [(1, "MHA"), (1, "Intent"), (2, "mha"), (3, None), (3, "MHA")]
    rows = (
        dict(target_id=n, region_id=r, pull_type=kind)
        for n, (r, kind) in enumerate(pull_types)
    )
    assert plain.rows(quotas.get_region_pull_types(table("targets", *rows))) == [
        (1, "territory"),
        (2, "intent"),
        (3, "intent"),
    ]
