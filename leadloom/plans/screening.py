"""Request-independent contact screening checks, shared by all pull types."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from leadloom.operators import matchback
from leadloom.operators.addresses import AddressIndex, to_places
from leadloom.operators.profiles import JURISDICTION_FLAGS, is_contactable
from leadloom.operators.rows import union_batches
from leadloom.operators.search import is_reachable, reachable
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.scratch import (
    materialize_for_join,
    materialize_with_metrics,
    hint_shuffle_if_large,
)
from leadloom.sources.tables import Tables


class IncrementalScreener:
    """Screens contacts in batches on demand, processing each contact at most once.

    Inputs are materialized tables with one row per ``contact_id``. Unreachable contacts fail the
    first check, so their profiles are never looked up.
    """

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES):
        self._tables = tables
        self._rules = rules
        self._seen: list[DataFrame] = []
        self._facts: list[DataFrame] = []

    def add(self, people: DataFrame, id_bounds: tuple[int, int] | None = None) -> None:
        """Screen a batch of all-new contacts. ``id_bounds`` lets the profile scan skip rows."""
        contact_ids = reachable(people).select("contact_id")
        profiles = self._tables.of_people("profiles", contact_ids)
        if id_bounds:
            profiles = profiles.where(col("contact_id").between(*id_bounds))
        self._seen.append(contact_ids)
        self._facts.append(screen(contact_ids, profiles, self._tables, self._rules))

    def with_facts(self, people: DataFrame, how: str = "left") -> DataFrame:
        """Add the :func:`build_screening_checks` inputs. Unscreened contacts have no profile."""
        return people.join(union_batches(*self._facts), "contact_id", how)

    def passing(self, people: DataFrame) -> DataFrame:
        """Filter already screened contacts to those that pass every check."""
        screened = self.with_facts(people, "inner")
        return screened.where(
            all_checks_pass(build_screening_checks(self._rules).values())
        ).select(*people.columns)

    def admit(self, people: DataFrame) -> DataFrame:
        """Screen any new contacts in ``people``, then return all those that pass every check."""
        people = materialize_for_join(reachable(people))
        unscreened = people
        if self._seen:
            unscreened = people.join(
                union_batches(*self._seen).hint("merge"), "contact_id", "left_anti"
            )
        metrics = (count("*"), F.min("contact_id"), F.max("contact_id"))
        unscreened, n_unscreened, min_id, max_id = materialize_with_metrics(
            unscreened, *metrics
        )
        if min_id is not None or not self._facts:
            self.add(hint_shuffle_if_large(unscreened, n_unscreened), (min_id, max_id))
        return self.passing(people)


def with_screening_fields(
    people: DataFrame, profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the profile fields that screening needs. They are null for contacts with no profile."""
    # Force a sort-merge join: Spark underestimates the size of a narrow projection of this wide
    # table and would broadcast millions of rows.
    return people.join(
        _select_screening_fields(profiles, rules).hint("merge"), "contact_id", "left"
    )


def screen(
    people: DataFrame, profiles: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the :func:`build_screening_checks` inputs for each contact that has a profile.

    Each step prunes the next: profiles are filtered to the ``contact_id`` values in ``people``, and
    customers and prospects to the ZIP codes and house numbers of those profiles.
    """
    screening_df = _select_screening_fields(profiles, rules).join(
        people, "contact_id", "left_semi"
    )
    if not rules.matchback:
        return screening_df
    return with_known_place_hits(screening_df, tables, rules, "street_zip").drop(
        "street", "street_zip"
    )


def with_known_place_hits(
    people: DataFrame,
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    zip_column: str = "zip",
) -> DataFrame:
    """Flag which kinds of customer and prospect address match each row's ``street`` and ZIP."""
    people = materialize_for_join(people)
    address_index = build_known_place_index(
        tables, rules, near=to_places(people, zip_column, "street")
    )
    return matchback.with_address_hits(
        people, address_index, rules.address_threshold, zip_column
    )


def with_matchback_hits(
    people: DataFrame, address_index: AddressIndex, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add address index matches to contacts with screening fields. Scans ``people`` twice."""
    return matchback.with_address_hits(
        people, address_index, rules.address_threshold, "street_zip"
    )


def build_screening_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the request-independent checks, keyed by name. None of them evaluates to null."""
    checks = {"reachable": is_reachable(), "enriched": isnotnull("has_profile")}
    if rules.screen_consent:
        checks["consenting"] = is_contactable()
    if rules.matchback:
        checks["not_customer"] = ~matchback.has_address_hit(*matchback.CUSTOMER_KINDS)
        checks["not_prospect"] = ~matchback.has_address_hit(matchback.PROSPECT)
    return checks


def all_checks_pass(checks: Iterable[Column]) -> Column:
    """Return a predicate that is true when every check passes."""
    return reduce(operator.and_, checks)


def build_known_place_index(
    tables: Tables, rules: Rules = DEFAULT_RULES, near: DataFrame | None = None
) -> AddressIndex:
    """Index customer and prospect addresses, optionally only those ``near`` the given places."""
    sites, prospects = (
        tables[name] if near is None else tables.near(name, near)
        for name in ("customer_sites", "prospects")
    )
    return matchback.build_suppression_index(
        matchback.get_customer_places(sites, matchback.get_customer_kinds(rules)),
        matchback.get_prospect_places(prospects),
        near=near,
    )


def customers_near(tables: Tables, people: DataFrame) -> DataFrame:
    """Return the customer sites in the contacts' ZIPs. With a store, only those areas are read."""
    return matchback.filter_customers_by_zip(
        tables.near("customer_sites", people), people
    )


def prospects_near(tables: Tables, people: DataFrame) -> DataFrame:
    """Return the prospects in the contacts' ZIPs. With a store, only those areas are read."""
    return matchback.filter_prospects_by_zip(tables.near("prospects", people), people)


def _select_screening_fields(profiles: DataFrame, rules: Rules) -> DataFrame:
    select_exprs = ["true AS has_profile"]
    if rules.screen_consent:
        select_exprs += [*JURISDICTION_FLAGS, "mobile_phone_do_not_call"]
    if rules.matchback:
        select_exprs += ["street", "zip AS street_zip"]
    return profiles.selectExpr("contact_id", *select_exprs)
