"""Ranked retrieval with early termination: find the first company winner of each search.

A search returns only the winner with the lowest id, so it need not be joined to every matching
person. The directory is scanned in ascending id ranges of geometrically increasing size. Once a
search finds a winner in a range, it is *resolved* and excluded from later ranges. The more people
match a search, the sooner it resolves, so its candidate pairs do not grow with the directory.

Early termination also limits expensive per-person checks, such as profile and address checks: they
run only on people who match an unresolved search.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from leadloom.functions.similarity import token_set_score
from leadloom.operators.accounts import AccountSearches
from leadloom.operators.ranking import top_per_group
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.operators.selection import select_top_per_company
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.scratch import materialize, materialize_with_metrics

# A smaller first range would not prune enough pairs to justify an extra Spark job.
FIRST_RANGE_SIZE = 1 << 15
RANGE_GROWTH_FACTOR = 8

_WINNER_COLUMNS = ("search_id", "contact_id", "company_id", "title_score")
_SEARCH_COMPANY_KEY = ["search_id", "company_id"]

_SAMPLES_PER_BOUND = 16
_MAX_RANGES = 12


def find_first_winners(
    searches: AccountSearches,
    people: DataFrame,
    rules: Rules = DEFAULT_RULES,
    ranges: list[Column] | None = None,
    eligibility_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the company winner with the lowest id for each search, if any, and their title score.

    A company's winner is its top person by ``rules.company_order`` among those who match the search
    and meet the title threshold. ``people`` holds the searchable people with their title parts, and
    is scanned several times per range. ``ranges``, from :func:`build_growing_id_ranges`, affects
    only performance.

    ``eligibility_filter`` returns the eligible subset of the people passed to it. The result is the
    same as filtering all ``people`` up front, but it runs only on those who can affect the outcome.
    """

    def filter_eligible(
        search_keys: DataFrame, df: DataFrame, *within: str
    ) -> DataFrame:
        return (
            eligibility_filter(searches.asked_for(search_keys, df, within))
            if eligibility_filter
            else df
        )

    pending, winner_batches = searches.keys, []
    for in_range in ranges or build_growing_id_ranges(people):
        if winner_batches:
            unresolved = pending.join(winner_batches[-1], "search_id", "left_anti")
            pending, n_pending = materialize_with_metrics(unresolved, count("*"))
            if not n_pending:
                break
        eligible_people = filter_eligible(pending, people.where(in_range))
        candidates = _find_candidates(searches, pending, eligible_people, rules)
        candidates, n_unconfirmed = materialize_with_metrics(
            candidates, count_if(~col("is_sure"))
        )
        winners = candidates.where("is_sure").select(*_WINNER_COLUMNS)
        if n_unconfirmed:
            companies = materialize(
                _find_unresolved_companies(searches, candidates, eligible_people, rules)
            )
            search_keys = pending.join(companies, "search_id")
            employees = filter_eligible(
                search_keys,
                people.join(companies, "company_id", "left_semi"),
                "company_id",
            )
            company_winners = _select_company_winners(
                searches, search_keys, employees, rules
            )
            winners = winners.union(
                company_winners.where(in_range).select(*_WINNER_COLUMNS)
            )
            first_winners = top_per_group(
                winners, ["search_id"], ["contact_id"], 1, "rank"
            )
            winners = materialize(first_winners.select(*_WINNER_COLUMNS))
        winner_batches.append(winners)
    return union_batches(*winner_batches)


def build_growing_id_ranges(
    people: DataFrame,
    first_size: int = FIRST_RANGE_SIZE,
    growth: int = RANGE_GROWTH_FACTOR,
) -> list[Column]:
    """Return predicates that split all ``contact_id`` values into ranges of increasing row count.

    Each bound is a low id from a hash sample ``growth`` times as sparse as the previous one, so
    the range sizes are roughly independent of the id distribution.
    """
    first_step = max(first_size // _SAMPLES_PER_BOUND, 1)
    steps = ", ".join(f"{first_step * growth**n}L" for n in range(_MAX_RANGES))
    samples = (
        people.where(f"xxhash64(contact_id) % {first_step} = 0")
        .selectExpr("contact_id", f"explode(array({steps})) AS step")
        .where("xxhash64(contact_id) % step = 0")
    )
    ranked = top_per_group(
        samples, ["step"], ["contact_id"], _SAMPLES_PER_BOUND, "rank"
    )
    bounds = (
        ranked.where(col("rank") == _SAMPLES_PER_BOUND).select("contact_id").collect()
    )
    return list(_bounds_to_predicates(sorted({bound for (bound,) in bounds})))


def with_title_score(pairs: DataFrame, threshold: int, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` whose best title score meets the threshold, and ``title_score``.

    A search without wanted titles accepts everyone, with a null score.
    """
    return (
        distinct_keys(pairs, [*keys, "job_title", "wanted_titles"])
        .withColumn("wanted_title", explode_outer("wanted_titles"))
        .withColumn("score", token_set_score("wanted_title", "job_title"))
        .groupBy(*keys)
        .agg(expr("max(score) FILTER (WHERE wanted_title IS NOT NULL) AS title_score"))
        .where(isnull("title_score") | (col("title_score") >= threshold))
    )


def _bounds_to_predicates(bounds: list[int]) -> Iterator[Column]:
    for low, high in pairwise([-(2**63) - 1, *bounds, 2**63 - 1]):
        if low < high:
            yield col("contact_id").between(low + 1, high)


def _find_candidates(
    searches: AccountSearches, pending: DataFrame, people: DataFrame, rules: Rules
) -> DataFrame:
    """Return each search's first confirmed winner and the unconfirmed titles with lower ids.

    When ranking by score, an exact title match confirms a winner (``is_sure``): it has the maximum
    score, and ties are broken by the lowest id.
    """
    is_confirmed = col("is_exact") & lit(rules.company_order == "score")
    unconfirmed_title = when(~is_confirmed, struct("job_title"))
    first_confirmed_id = expr("min(if(is_sure, contact_id, NULL))").over(
        Window.partitionBy("search_id")
    )
    return (
        searches.meet(pending, people, unconfirmed_title, ["contact_id"])
        .groupBy("search_id", is_confirmed.alias("is_sure"), unconfirmed_title)
        .agg(expr("min((contact_id, company_id, job_title, wanted_titles)) AS first"))
        .select("search_id", "is_sure", "first.*")
        .withColumn("first_sure", first_confirmed_id)
        .where("is_sure OR first_sure IS NULL OR contact_id < first_sure")
        .withColumn("title_score", expr("if(size(wanted_titles) > 0, 100, NULL)"))
    )


def _find_unresolved_companies(
    searches: AccountSearches, candidates: DataFrame, people: DataFrame, rules: Rules
) -> DataFrame:
    """Find the companies of people with a qualifying title who precede a search's confirmed winner.

    Titles are scored first, so a search with no qualifying title is not joined to any company.
    """
    # Wrap the title in a struct to make the join null-safe.
    title = struct("job_title").alias("title")
    unconfirmed = candidates.where("NOT is_sure")
    key_columns = ("search_id", "first_sure", "title")
    scored = with_title_score(
        unconfirmed.select("*", title), rules.title_threshold, *key_columns
    )
    search_keys = searches.keys.join(
        materialize(scored.select(*key_columns)), "search_id"
    )
    pairs = searches.meet(
        search_keys,
        people.select("*", title),
        col("company_id"),
        ["contact_id"],
        within=["title"],
    )
    return distinct_keys(
        pairs.where("first_sure IS NULL OR contact_id < first_sure"),
        _SEARCH_COMPANY_KEY,
    )


def _select_company_winners(
    searches: AccountSearches,
    search_keys: DataFrame,
    employees: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Select the winner for each search and company in ``search_keys``, across all id ranges."""
    id_order = (
        asc("contact_id") if rules.company_order == "score" else desc("contact_id")
    )
    pairs = searches.meet(
        search_keys, employees, col("job_title"), [id_order], within=["company_id"]
    )
    scored = with_title_score(
        pairs, rules.title_threshold, *_SEARCH_COMPANY_KEY, "contact_id"
    )
    return select_top_per_company(scored, ["search_id"], order=rules.company_order)
