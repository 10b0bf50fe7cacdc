"""The account-list pull: select one lead for each row submitted by an account manager."""

import operator
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from leadloom.operators.accounts import AccountSearches, prepare_searchable_contacts
from leadloom.operators.bitmaps import count_matches
from leadloom.operators.profiles import with_profile_details
from leadloom.operators.retrieval import (
    FIRST_RANGE_SIZE,
    find_first_winners,
    build_growing_id_ranges,
    with_title_score,
)
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.operators.search import (
    meets_revenue_floor,
    meets_contact_criteria,
    reachable,
    with_employer,
)
from leadloom.plans.pull import LEAD_FIELDS, PERSON_COLUMNS, with_lead_fields
from leadloom.plans.screening import IncrementalScreener, build_screening_checks
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.csv_files import write_leads_csv
from leadloom.sources.schemas import PROFILE_FIELDS
from leadloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    hint_shuffle_if_large,
)
from leadloom.sources.tables import Tables

# Up to this many contacts, screening up front is cheaper than the extra jobs of on-demand screening.
MAX_SCREENED_WHOLE = 1_000_000

DELIVERED = "delivered"
NO_MATCH = "no_match"
WRONG_TITLE = "wrong_title"

# Maps each screening check to the outcome of a list row whose last remaining candidates fail it.
_FAILING = {
    "reachable": "unreachable",
    "enriched": "no_profile",
    "consenting": "no_consent",
    "not_customer": "customer",
    "not_prospect": "prospect",
}

_PERSON_COLUMNS = (*PERSON_COLUMNS, "email", "phone", "full_name")


class AccountPull:
    """Builds the account list's ``searches``, the eligible ``people`` and each search's ``picks``.

    Contacts are screened on demand, only when they match an unresolved search. If there are at most
    ``max_screened_whole`` eligible contacts, all are screened up front instead, in parallel with
    preparing the searches. Both strategies produce the same picks.
    """

    def __init__(
        self,
        tables: Tables,
        contacts: DataFrame,
        rules: Rules = DEFAULT_RULES,
        first_range: int = FIRST_RANGE_SIZE,
        max_screened_whole: int = MAX_SCREENED_WHOLE,
    ):
        self._rules = rules
        self._screening = screener = IncrementalScreener(tables, rules)

        def prepare_contacts() -> tuple[DataFrame, list[Column], bool]:
            # Sorting the files lets scans skip pages outside the requested ID range.
            eligible = _prepare_eligible_contacts(
                contacts, tables, rules
            ).sortWithinPartitions("contact_id")
            people, n_people = materialize_with_metrics(eligible, count("*"))
            id_ranges = (
                build_growing_id_ranges(people, first_range)
                if n_people > first_range
                else [lit(True)]
            )
            if is_prescreened := n_people <= max_screened_whole:
                screener.add(people)
            return people, id_ranges, is_prescreened

        self.searches, (people, id_ranges, is_prescreened) = run_in_parallel(
            tables.spark, lambda: _searches(tables, rules), prepare_contacts
        )
        self.people = people = self.searches.with_title_parts(people)
        if is_prescreened:
            self.picks = find_first_winners(
                self.searches, screener.passing(people), rules, id_ranges
            )
        else:
            # Materialize so that repeated reads don't fetch the title parts again.
            self.people = people = materialize(
                people.sortWithinPartitions("contact_id")
            )
            self.picks = find_first_winners(
                self.searches, people, rules, id_ranges, screener.admit
            )

    def failures(self) -> DataFrame:
        """Return the ``outcome`` of each search that has candidates but no pick.

        The outcome identifies the first check that left no candidates, starting with the title
        match. These searches were never resolved, so all their candidates have been screened.
        """
        checks = build_screening_checks(self._rules)
        n_passed = sum(
            passed.cast("int") for passed in accumulate(checks.values(), operator.and_)
        )
        people = self._screening.with_facts(self.people).withColumn(
            "n_passed", n_passed
        )
        unresolved = self.searches.keys.join(self.picks, "search_id", "left_anti")
        # Among contacts with equivalent titles, only the one that passes the most checks matters.
        dedup_key = expr("if(is_exact, NULL, job_title)")
        most_passed_first = desc("n_passed")
        pairs = self.searches.meet(
            unresolved, people, dedup_key, [most_passed_first, "contact_id"]
        )
        candidates = materialize(
            pairs.select("search_id", "wanted_titles", "job_title", "n_passed")
        )
        title_matches = with_title_score(
            candidates, self._rules.title_threshold, "search_id", "n_passed"
        )
        stages = candidates.selectExpr("search_id", "0 AS stage").union(
            title_matches.selectExpr("search_id", "n_passed + 1")
        )
        reasons = lit([WRONG_TITLE, *(_FAILING[check] for check in checks)])
        return stages.groupBy("search_id").agg(reasons[F.max("stage")].alias("outcome"))


def account_criteria_matches(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each list row's counts of eligible matching contacts and companies, and lowest ID."""
    searches, people = run_in_parallel(
        tables.spark,
        lambda: _searches(tables, rules, rough=True),
        lambda: materialize(_prepare_eligible_contacts(tables.contacts, tables, rules)),
    )
    counts = count_matches(searches, searches.with_title_parts(people))
    return searches.per_list_row(counts, "left").fillna(
        0, ["n_contacts", "n_companies"]
    )


def account_list_leads(
    tables: Tables, rules: Rules = DEFAULT_RULES, fields: Iterable[str] = LEAD_FIELDS
) -> DataFrame:
    """Return at most one new, reachable contact per list row that meets the row's criteria."""
    pull = AccountPull(tables, reachable(tables.contacts), rules)
    leads = with_lead_fields(
        pull.picks, tables.of_people("profiles", pull.picks), rules, fields
    )
    return pull.searches.per_list_row(leads)


def deliver_account_list(
    tables: Tables, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every list row's ``outcome``, with all profile fields for delivered leads.

    For rows without a lead, the outcome identifies the first check that left no candidates. Writes
    CSVs of the leads to ``<output_dir>/leads`` and of the remaining rows, with their criteria, to
    ``<output_dir>/unanswered``.
    """
    pull = AccountPull(tables, tables.contacts, rules)
    picks = pull.picks
    profiles, details = (
        tables.of_people(name, picks) for name in ("profiles", "profile_details")
    )
    leads = with_lead_fields(picks.drop("company_id"), profiles, rules, PROFILE_FIELDS)
    leads = with_profile_details(leads, picks, details).withColumn(
        "outcome", lit(DELIVERED)
    )

    results = pull.searches.per_list_row(union_batches(pull.failures(), leads), "left")
    is_lead = col("outcome") == DELIVERED
    results, n_leads, n_unanswered = materialize_with_metrics(
        results.fillna({"outcome": NO_MATCH}), count_if(is_lead), count_if(~is_lead)
    )

    delivered = results.where(is_lead).drop("outcome")
    unanswered = results.where(~is_lead).select("list_row_id", "outcome")
    unanswered = tables.account_list.join(
        hint_shuffle_if_large(unanswered, n_unanswered), "list_row_id"
    )
    run_in_parallel(
        tables.spark,
        lambda: write_leads_csv(delivered, f"{output_dir}/leads", n_leads),
        lambda: write_leads_csv(unanswered, f"{output_dir}/unanswered", n_unanswered),
    )
    return results


def _searches(tables: Tables, rules: Rules, rough: bool = False) -> AccountSearches:
    qualified = tables.contacts.where(meets_contact_criteria(rules))
    return AccountSearches(tables.account_list, qualified, tables.zip_centroids, rough)


def _prepare_eligible_contacts(
    contacts: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    qualified = distinct_keys(
        contacts.where(meets_contact_criteria(rules)), _PERSON_COLUMNS
    )
    eligible = with_employer(qualified, tables.companies).where(
        meets_revenue_floor(rules)
    )
    return prepare_searchable_contacts(eligible, tables.zip_centroids)
