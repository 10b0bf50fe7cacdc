import random

import pytest

from leadloom.operators.counting import count_linked_members
from tests import plain


@pytest.mark.parametrize("max_listed", [0, 12, 1_000])
def test_counts_are_exact_for_any_number_of_hot_keys(spark, max_listed):
    rng = random.Random(2)
    keys = [*[1, 2, 3, 4] * 10, *range(5, 45)]
    members = sorted({(rng.choice(keys), rng.randrange(120)) for _ in range(400)})
    links = [(rng.randrange(40), rng.choice([*keys, 99, None])) for _ in range(120)]
    members_by_owner = {
        owner: {member for key, member in members if (owner, key) in links}
        for owner, _ in links
    }

    counts = count_linked_members(
        plain.create_df(spark, links, "owner int, key int"),
        plain.create_df(spark, members, "key int, member int"),
        ["owner"],
        "key",
        "member",
        max_listed,
    )
    expected = {
        owner: len(linked) for owner, linked in members_by_owner.items() if linked
    }
    assert dict(plain.rows(counts)) == expected


def test_hot_key_does_not_cause_join_explosion(spark):
    """A naive join on the shared key yields ten billion pairs. Each member also has a unique key."""
    members_df = spark.range(100_000).selectExpr("id", "explode(array(-1L, id)) AS key")
    counts = count_linked_members(
        members_df.toDF("owner", "key"), members_df, ["owner"], "key", "id"
    )
    assert plain.rows(counts.groupBy("n_members").count()) == [(100_000, 100_000)]
