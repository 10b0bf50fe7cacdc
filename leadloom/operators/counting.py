"""Exact distinct counts across a many-to-many join, avoiding row explosion on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from leadloom.operators.rows import distinct_keys
from leadloom.sources.scratch import materialize

MAX_LISTED_MEMBERS = 100


def count_linked_members(
    links: DataFrame,
    members: DataFrame,
    owner: Sequence[str],
    key: str,
    member: str,
    hot_key_threshold: int = MAX_LISTED_MEMBERS,
) -> DataFrame:
    """Return ``n_members``, the distinct member count across each owner's linked keys.

    ``links`` holds ``owner`` and ``key``; ``members`` holds distinct pairs of ``key`` and
    ``member``, and should be materialized. Members of a regular key are joined directly to its
    owners. For keys with more than ``hot_key_threshold`` members, they are pre-aggregated into
    groups instead, since members with the same hot keys reach the same owners through those keys.
    """
    links = distinct_keys(links, [*owner, key])
    members = members.select(key, member)
    hot_keys = members.groupBy(key).count().where(col("count") > hot_key_threshold)
    if hot_keys.isEmpty():
        return _sum_member_counts(
            _to_unit_counts(links.join(members, key), owner, member), owner
        )

    hot_keys = materialize(hot_keys)
    hot_key_members = members.join(hot_keys, key, "left_semi")
    # The min and max identify a set of up to two hot keys. A member with more gets its own group.
    group_expr = f"(min({key}), max({key}), if(count(*) > 2, {member}, NULL)) AS crowd"
    member_groups = materialize(hot_key_members.groupBy(member).agg(expr(group_expr)))
    group_sizes = (
        hot_key_members.join(member_groups, member).groupBy(key, "crowd").count()
    )
    group_counts = materialize(
        distinct_keys(links.join(group_sizes, key), [*owner, "crowd", "count"])
    )

    remaining_counts = (
        links.join(
            members.join(hot_keys, key, "left_anti").join(
                member_groups, member, "left"
            ),
            key,
        )
        .join(group_counts, [*owner, "crowd"], "left_anti")
        .transform(_to_unit_counts, owner, member)
    )
    return _sum_member_counts(
        group_counts.drop("crowd").unionByName(remaining_counts), owner
    )


def _to_unit_counts(pairs: DataFrame, owner: Sequence[str], member: str) -> DataFrame:
    return distinct_keys(pairs, [*owner, member]).select(*owner, lit(1).alias("count"))


def _sum_member_counts(counts: DataFrame, owner: Sequence[str]) -> DataFrame:
    return counts.groupBy(*owner).agg(F.sum("count").alias("n_members"))
