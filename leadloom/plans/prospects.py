"""Build a prospect call list from the contacts that the prospect matchback suppresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from leadloom.operators import matchback
from leadloom.operators.addresses import PLACE, AddressIndex, to_places
from leadloom.operators.intent import qualifying_signals
from leadloom.operators.profiles import enrich_contacts
from leadloom.operators.radius import build_coverage_lookup
from leadloom.operators.search import filter_eligible_contacts, reachable
from leadloom.operators.titles import match_any_wanted_title
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables

CALL_LIST_FIELDS = (
    "company_id",
    "job_title",
    "email",
    "phone",
    "direct_phone_do_not_call",
)


def prospect_call_list(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the best contact and nearest branch for each prospect that is not yet a customer.

    ``n_people`` counts the contacts at the prospect's address who are eligible, reachable, have a
    wanted title and are not at a customer's address. The one with the highest title score is
    selected, with ties broken by lowest id. Each row has that contact's ``CALL_LIST_FIELDS``, their
    company's ``n_signals``, and the nearest branch that covers the prospect's ZIP, if any.
    Prospects with no qualifying contact are omitted.
    """
    best_contacts, coverage = run_in_parallel(
        tables.spark,
        lambda: _select_best_contacts(tables, rules),
        lambda: build_coverage_lookup(
            tables.branches, tables.zip_centroids, rules.radius_miles
        ),
    )
    signal_counts = (
        qualifying_signals(tables.intent_signals, rules).groupBy("company_id").count()
    )
    return (
        enrich_contacts(
            best_contacts, tables.of_people("profiles", best_contacts), CALL_LIST_FIELDS
        )
        .join(materialize(signal_counts), "company_id", "left")
        .join(coverage, "zip", "left")
        .selectExpr(
            *("prospect_id", "zip", "branches[0] AS branch_id", "n_people"),
            *(
                "contact_id",
                "title_score",
                *CALL_LIST_FIELDS,
                "coalesce(count, 0) AS n_signals",
            ),
        )
    )


def _select_best_contacts(tables: Tables, rules: Rules) -> DataFrame:
    """Select the best contact per distinct address, avoiding a many-to-many join to prospects."""
    eligible = filter_eligible_contacts(
        reachable(tables.contacts), tables.companies, rules
    )
    eligible = materialize(eligible.select("contact_id", "job_title"))
    title_matches = match_any_wanted_title(
        eligible, tables.targets, rules.title_threshold
    )
    contacts = enrich_contacts(
        title_matches, tables.of_people("profiles", title_matches), ["street", "zip"]
    )
    contacts = materialize(
        to_places(contacts, "zip", "street", "contact_id", "title_score")
    )

    sites, prospects = (
        tables.near(name, contacts) for name in ("customer_sites", "prospects")
    )
    sites = matchback.get_customer_places(sites, matchback.get_customer_kinds(rules))
    prospects = matchback.get_prospect_places(prospects).drop("kind")
    customer_index, prospect_index = run_in_parallel(
        tables.spark,
        lambda: AddressIndex(sites, near=contacts),
        lambda: AddressIndex(prospects, near=contacts),
    )
    threshold = rules.address_threshold
    all_places = contacts.select(*PLACE).union(prospect_index.spellings.select(*PLACE))
    customer_matches = materialize(
        customer_index.hits(all_places, threshold, enough=threshold).select(*PLACE)
    )

    contacts_by_place = (
        contacts.join(customer_matches, PLACE, "left_anti")
        .groupBy(*PLACE)
        .agg(
            count("*").alias("n"),
            expr("min((-title_score AS lack, contact_id)) AS best"),
        )
    )
    best_contacts = (
        prospect_index.matches(contacts, threshold)
        .join(contacts_by_place, PLACE)
        .groupBy("zip", col("known_address").alias("address"))
        .agg(F.sum("n").alias("n_people"), F.min("best").alias("best"))
        .join(customer_matches, PLACE, "left_anti")
        .selectExpr(*PLACE, "n_people", "best.contact_id", "-best.lack AS title_score")
    )
    return materialize(
        prospects.distinct().join(materialize(best_contacts), PLACE).drop("address")
    )
