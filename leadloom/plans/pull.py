"""The lead pull pipeline: plan requests, search, screen, apply quotas and enrich the leads."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull

from leadloom.functions.text import clean_zip
from leadloom.operators.intent import search_intent
from leadloom.operators.profiles import callable_phone, enrich_contacts
from leadloom.operators.quotas import (
    INTENT,
    PULL_TYPES,
    REQUEST_KEY,
    TERRITORY,
    plan_requests,
)
from leadloom.operators.radius import build_coverage_lookup
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.operators.search import (
    meets_contact_criteria,
    search_company_contacts,
    search_contacts,
    filter_qualified_contacts,
    with_employer,
)
from leadloom.operators.selection import (
    select_top_per_company,
    exclude_served_companies,
    take_quota,
)
from leadloom.operators.titles import build_title_match_lookup, with_target_title_score
from leadloom.plans.screening import all_checks_pass, build_screening_checks, screen
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.schemas import PROFILE_FIELDS, to_ddl
from leadloom.sources.scratch import (
    materialize,
    materialize_for_join,
    materialize_with_metrics,
)
from leadloom.sources.tables import Tables

PICK_COLUMNS = {
    "region_id": "bigint",
    "branch_id": "bigint",
    "target_id": "bigint",
    "pull": "string",
    "pick": "int",
    "contact_id": "bigint",
    "company_id": "bigint",
    "title_score": "int",
}

# Profile fields included in a lead by default.
LEAD_FIELDS = ("job_title", "email", "phone", "street", "zip")

LEAD_COLUMNS = PICK_COLUMNS | {name: PROFILE_FIELDS[name] for name in LEAD_FIELDS}
LEAD_SCHEMA = to_ddl(LEAD_COLUMNS)

# Checks that need only the search result. The others require the contact's enriched profile.
PRESCREEN_CHECKS = ("titled", "reachable")

# Columns that a pull needs from the contacts table.
PERSON_COLUMNS = (
    "contact_id",
    "company_id",
    "job_title",
    "zip",
    "has_email",
    "has_mobile_phone",
)


class StoredPlan(NamedTuple):
    """A materialized request plan with its row count, total quota and largest quota."""

    rows: DataFrame
    n_rows: int
    total_quota: int
    largest_quota: int


class LeadPull:
    """A lead pull over all requests at once. Each stage is a DataFrame, built on first use.

    The search, title and reachability filters run first, so only contacts that pass them go through
    address screening. Screening precedes ranking, so a suppressed contact is replaced by another at
    the same company in the same pass. The wide profile table is joined last, to the few picks.

    ``pulls`` and ``region_ids`` filter the requests to process, without changing any quota.
    """

    def __init__(
        self,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        pulls: Sequence[str] = PULL_TYPES,
        region_ids: Sequence[int] | None = None,
    ):
        self.tables = tables
        self.rules = rules
        self._pulls = pulls
        self._region_ids = region_ids

    @property
    def plan(self) -> DataFrame:
        """One row per branch and target in each region, including zero quotas."""
        return self.stored_plan.rows

    @cached_property
    def stored_plan(self) -> StoredPlan:
        """The materialized plan, with the metrics observed during the write."""
        metrics = (count("*"), zeroifnull(F.sum("quota")), zeroifnull(F.max("quota")))
        return StoredPlan(*materialize_with_metrics(self._planned(), *metrics))

    @cached_property
    def requests(self) -> DataFrame:
        """The plan rows with a positive quota."""
        return self.plan.where("quota > 0")

    @cached_property
    def reach(self) -> DataFrame:
        """The coverage lookup from each ZIP to the branches within the search radius."""
        tables = self.tables
        return build_coverage_lookup(
            tables.branches, tables.zip_centroids, self.rules.radius_miles
        )

    @cached_property
    def signals(self) -> DataFrame:
        """The top-ranked signals for each intent request."""
        tables = self.tables
        requests, coverage = self._requests_and_reach(INTENT)
        return search_intent(
            requests, tables.intent_signals, tables.companies, coverage, self.rules
        )

    @cached_property
    def interested_companies(self) -> DataFrame:
        """The distinct companies in each intent request's top-ranked signals."""
        return materialize(distinct_keys(self.signals, [*REQUEST_KEY, "company_id"]))

    def profiles_of(self, contacts: DataFrame) -> DataFrame:
        """Return the profiles for ``contacts``, at most one each. May include other contacts."""
        return self.tables.of_people("profiles", contacts)

    @cached_property
    def found(self) -> DataFrame:
        """The search results, one row per request and contact, before any further checks."""
        contacts = filter_qualified_contacts(self._directory(), self.rules).select(
            *PERSON_COLUMNS
        )
        return self._search(with_employer(contacts, self.tables.companies))

    @cached_property
    def candidates(self) -> DataFrame:
        """The rows of :attr:`found`, with the columns that :attr:`tests` needs, in check order.

        Contacts that fail any of the ``PRESCREEN_CHECKS`` skip screening and count as not enriched.
        """
        scored = materialize_for_join(self._rated)
        return scored.join(
            self._screen(scored.where(self.promising)), "contact_id", "left"
        )

    @property
    def promising(self) -> Column:
        """Whether a candidate passes the ``PRESCREEN_CHECKS``."""
        return all_checks_pass(self.tests[name] for name in PRESCREEN_CHECKS)

    @cached_property
    def tests(self) -> dict[str, Column]:
        """The checks that a candidate must pass, keyed by name, in funnel order."""
        return {"titled": col("has_wanted_title"), **build_screening_checks(self.rules)}

    @cached_property
    def shortlist(self) -> DataFrame:
        """The candidates that pass the ``PRESCREEN_CHECKS``, before any profile lookup."""
        return materialize_for_join(self._rated.where(self.promising))

    @cached_property
    def survivors(self) -> DataFrame:
        """The candidates that pass every check."""
        screened = self.shortlist.join(self._screen(self.shortlist), "contact_id")
        screened = screened.where(all_checks_pass(self.tests.values()))
        return screened.select(*REQUEST_KEY, "contact_id", "company_id", "title_score")

    def winners(self) -> DataFrame:
        """Return the top :attr:`survivors` per request and company, before quotas are applied."""
        candidates, max_per_company = self.survivors, 1
        if self.rules.honour_contacts_per_site:
            candidates = candidates.join(
                self.requests.select(*REQUEST_KEY, "contacts_per_site"), REQUEST_KEY
            )
            max_per_company = greatest("contacts_per_site", lit(1))
        top_contacts = select_top_per_company(
            candidates, REQUEST_KEY, max_per_company, self.rules.company_order
        )
        return top_contacts.drop("contacts_per_site")

    def picks(self, served: DataFrame | None = None) -> DataFrame:
        """Fill each quota from :meth:`winners`, excluding the request's companies in ``served``."""
        top_contacts = self.winners()
        if served is not None:
            top_contacts = exclude_served_companies(top_contacts, served, REQUEST_KEY)
        quotas = self.requests.select("region_id", *REQUEST_KEY, "pull", "quota")
        picks = take_quota(
            top_contacts, quotas, REQUEST_KEY, self.stored_plan.largest_quota
        )
        return materialize(picks.select(*PICK_COLUMNS, "company_rank"))

    def leads(
        self, fields: Iterable[str] = LEAD_FIELDS, served: DataFrame | None = None
    ) -> DataFrame:
        """Return the picks enriched with the given profile fields."""
        picks = self.picks(served).select(*PICK_COLUMNS)
        return with_lead_fields(picks, self.profiles_of(picks), self.rules, fields)

    def _planned(self) -> DataFrame:
        branches = self.tables.branches
        targets = self.tables.targets
        plan = plan_requests(branches, targets, self.rules.budget, self._region_ids)
        return plan.where(col("pull").isin(*self._pulls))

    @cached_property
    def _rated(self) -> DataFrame:
        """The rows of :attr:`found`, projected to their keys and the prescreen columns."""
        scored = with_target_title_score(
            self._found_with_title_fits(), self.tables.targets
        )
        contact_columns = ("contact_id", "company_id", "has_email", "has_mobile_phone")
        return scored.select(
            *REQUEST_KEY, "pull", *contact_columns, "title_score", "has_wanted_title"
        )

    def _found_with_title_fits(self) -> DataFrame:
        tables = self.tables
        rules = self.rules
        contacts = self._directory()
        qualified = contacts.where(meets_contact_criteria(rules))
        title_lookup, _ = run_in_parallel(
            tables.spark,
            lambda: build_title_match_lookup(
                qualified, tables.targets, rules.title_threshold
            ),
            lambda: self._searches,
        )
        # Force a sort-merge join: an intent pull needs only the company ids, so Spark would
        # otherwise broadcast millions of them.
        companies = tables.companies.hint("merge")
        company_contacts = with_employer(
            distinct_keys(qualified, PERSON_COLUMNS), companies
        )
        return self._search(company_contacts.join(title_lookup, "job_title", "left"))

    def _screen(self, contacts: DataFrame) -> DataFrame:
        return screen(contacts, self.profiles_of(contacts), self.tables, self.rules)

    def _requests_and_reach(self, pull_type: str) -> tuple[DataFrame, DataFrame]:
        requests, coverage = run_in_parallel(
            self.tables.spark, lambda: self.requests, lambda: self.reach
        )
        return requests.where(col("pull") == pull_type), coverage

    @cached_property
    def _searches(self) -> dict[str, Callable[[DataFrame], DataFrame]]:
        """The search function for each pull type, which matches contacts to requests."""
        searches = {}
        if TERRITORY in self._pulls:
            requests, coverage = self._requests_and_reach(TERRITORY)
            searches[TERRITORY] = partial(
                search_contacts, requests, reach=coverage, rules=self.rules
            )
        if INTENT in self._pulls:
            searches[INTENT] = partial(
                search_company_contacts, self.interested_companies
            )
        return searches

    def _search(self, contacts: DataFrame) -> DataFrame:
        searches = self._searches.items()
        return union_batches(
            *(
                search(contacts).withColumn("pull", lit(pull_type))
                for pull_type, search in searches
            )
        )

    def _directory(self) -> DataFrame:
        """Return the contacts to search. An intent-only pull needs only those at its companies."""
        if TERRITORY in self._pulls:
            return self.tables.contacts
        return self.tables.contacts.join(
            self.interested_companies, "company_id", "left_semi"
        )


def with_lead_fields(
    picks: DataFrame,
    profiles: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fields: Iterable[str] = LEAD_FIELDS,
) -> DataFrame:
    """Add profile fields to the picks. Each lead keeps the company it was selected under."""
    fields = [name for name in fields if name not in picks.columns]
    profiles = profiles.withColumn("zip", clean_zip("zip"))
    if rules.screen_consent:
        profiles = profiles.withColumn("phone", callable_phone())
    return enrich_contacts(picks, profiles, fields).select(*picks.columns, *fields)


def territory_leads(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads for regions that pull by territory."""
    return LeadPull(tables, rules, [TERRITORY]).leads()


def pull_intent_leads(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads for regions that pull by buying intent."""
    return LeadPull(tables, rules, [INTENT]).leads()


def pull_all_leads(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the leads for all regions, using each region's pull type."""
    return LeadPull(tables, rules).leads()
