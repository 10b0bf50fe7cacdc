import random

import pytest
from pyspark.sql.functions import desc, lit

from leadloom.operators.paging import paginate
from leadloom.operators.ranking import number_rows, top_per_group
from tests import plain

_random = random.Random(3)
ROWS = [
    (_random.choice(["hot", "hot", "b", "c", None]), _random.choice([1, 2, 3, None]), n)
    for n in _random.sample(range(-10_000, 10_000), 3_000)
]


@pytest.fixture(scope="module")
def rows(spark):
    return plain.create_df(spark, ROWS, "team string, score int, id bigint")


def compute_ranks(sort_key):
    """Return each id's 1-based rank within its team, ordered by ``sort_key``."""
    ids_by_team = {}
    for team, _, row_id in sorted(ROWS, key=sort_key):
        ids_by_team.setdefault(team, []).append(row_id)
    return {
        row_id: rank
        for ids in ids_by_team.values()
        for rank, row_id in enumerate(ids, 1)
    }


RANKS_BY_SCORE = compute_ranks(lambda row: (-(row[1] or 0), row[2]))
RANKS_BY_ID = compute_ranks(lambda row: row[2])


@pytest.mark.parametrize("limit", [0, 3, 1_100])
@pytest.mark.parametrize("as_column", [False, True])
def test_returns_top_n_rows_per_group(rows, limit, as_column):
    limit_arg = lit(limit) if as_column else limit
    top_df = top_per_group(rows, ["team"], [desc("score"), "id"], limit_arg, "rank")
    assert dict(plain.rows(top_df, "id", "rank")) == {
        n: r for n, r in RANKS_BY_SCORE.items() if r <= limit
    }


@pytest.mark.parametrize("max_group_rows", [10, 10_000])
def test_row_numbers_are_unaffected_by_splitting_large_groups(rows, max_group_rows):
    orderings = {"by_score": [desc("score"), "id"], "by_id": ["id"]}
    numbered = number_rows(rows, ["team"], orderings, max_group_rows)
    assert numbered.columns == [*rows.columns, *orderings]
    expected = sorted((n, RANKS_BY_SCORE[n], RANKS_BY_ID[n]) for n in RANKS_BY_ID)
    assert plain.rows(numbered, "id", *orderings) == expected


def test_global_row_numbers_are_correct_when_table_is_split(rows):
    numbered = number_rows(rows, [], {"place": ["id"]}, max_group_rows=10)
    assert plain.rows(numbered, "place", "id") == list(
        enumerate(sorted(RANKS_BY_ID), 1)
    )


@pytest.mark.parametrize(("first_page", "pages"), [(1, 2), (3, 1), (4, None)])
def test_paginate_returns_requested_pages(rows, first_page, pages):
    paged = paginate(rows, ["team"], ["id"], 50, first_page, pages)
    requested_pages = range(first_page, first_page + (pages or len(ROWS)))
    positions = [
        (n, (rank - 1) // 50 + 1, (rank - 1) % 50 + 1)
        for n, rank in RANKS_BY_ID.items()
    ]
    expected = sorted(row for row in positions if row[1] in requested_pages)
    assert plain.rows(paged, "id", "page", "position") == expected
