import pytest

from leadloom.operators import titles
from tests import plain
from tests.odd_tables import JOB_TITLES

TARGET_TITLES = ["Facilities Manager", "Plant Manager", "VP 'Operations'", "経理"]


@pytest.fixture
def contacts(table):
    return table(
        "contacts", *(dict(contact_id=n, job_title=t) for n, t in enumerate(JOB_TITLES))
    )


@pytest.mark.parametrize("max_inline", [2, 500])
def test_scores_all_title_pairs_with_and_without_inlining(table, contacts, max_inline):
    targets = table(
        "targets",
        dict(titles=", ".join(TARGET_TITLES)),
        dict(titles=f"{TARGET_TITLES[0]},"),
        {},
    )
    job_titles = set(JOB_TITLES) - {None}
    expected = sorted(
        (title, target, plain.score(title, target))
        for title in job_titles
        for target in TARGET_TITLES
    )
    assert (
        plain.rows(titles.score_all_titles(contacts, targets, max_inline)) == expected
    )


def test_blank_target_titles_produce_no_scores(table, contacts):
    assert titles.score_all_titles(
        contacts, table("targets", dict(titles=" , "))
    ).isEmpty()


def test_each_row_is_matched_against_its_own_title_list(spark):
    df = plain.create_df(
        spark,
        [
            (1, "Facilities Mgr", "Plant Manager, Facilities Manager"),
            (2, "Facilities Mgr", "Plant Manager"),
            (3, "general mgr facilities", "Facilities Manager"),
            (4, None, "Plant Manager"),
            (5, None, None),
            (6, "Cook", " , "),
        ],
        "id int, job_title string, titles string",
    )
    matched = plain.rows(titles.match_titles(df), "id", "title_score")
    assert matched == [(1, 88), (3, 75), (5, None), (6, None)]
    assert plain.column(titles.match_titles(df, threshold=76), "id") == [1, 5, 6]
