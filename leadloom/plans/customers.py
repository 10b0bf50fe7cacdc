"""Reports that link the directory and the prospect list to existing customers by address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    when,
)

from leadloom.operators import matchback
from leadloom.operators.addresses import PLACE, AddressIndex, to_places
from leadloom.operators.counting import count_linked_members
from leadloom.operators.intent import qualifying_signals, summarize_interest
from leadloom.operators.matchback import (
    BILLING,
    CUSTOMER_KINDS,
    PROSPECT,
    SERVICE,
    has_address_hit,
)
from leadloom.operators.rows import distinct_keys
from leadloom.plans.screening import build_known_place_index
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables

_KNOWN_ADDRESS_KEY = ["crowd", "known_id"]


def audit_matchback(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each profile's match flags by address type and the first pass that suppresses it."""
    suppression_index = matchback.build_suppression_index(
        matchback.get_customer_places(tables.customer_sites, CUSTOMER_KINDS),
        matchback.get_prospect_places(tables.prospects),
    )
    pass_results = (
        when(has_address_hit(kind), kind) for kind in (SERVICE, BILLING, PROSPECT)
    )
    verdict = coalesce(*pass_results, lit("new"))
    flagged = matchback.with_address_hits(
        tables.profiles, suppression_index, rules.address_threshold
    )
    return flagged.select(
        "contact_id", *matchback.HIT_FLAGS.values(), verdict.alias("verdict")
    )


def doubtful_suppressions(
    tables: Tables, rules: Rules = DEFAULT_RULES, confident_score: int = 90
) -> DataFrame:
    """Return suppressed profiles whose best match scores below ``confident_score``.

    Each row includes that match. Address matching is loose enough to match "100 Main St" with
    "100 Oak St", so these suppressions may be false positives.
    """
    contact_addresses = to_places(tables.profiles, "zip", "street", "contact_id")
    weak_matches = (
        build_known_place_index(tables, rules)
        .hits(contact_addresses, rules.address_threshold, enough=confident_score)
        .groupBy(*PLACE)
        .agg(
            expr(
                "min_by((kind, known_address, score), (-score, kind, known_address)) AS best"
            )
        )
        .where(col("best.score") < confident_score)
    )
    suppressed = contact_addresses.join(materialize(weak_matches), PLACE)
    return suppressed.selectExpr("contact_id", "zip", "address AS street", "best.*")


def converted_prospects(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return prospects at a customer address, with the best match and the number of customers.

    Matching runs once per distinct address, avoiding a many-to-many prospect-to-customer join.
    """
    prospects = matchback.get_prospect_places(tables.prospects)
    customers = _get_customer_places(tables, rules)
    matches, address_customers = _get_matches_and_address_customers(
        AddressIndex(customers), prospects, customers, rules
    )
    first_customers = address_customers.groupBy("known_id").agg(
        expr("min((is_billed, customer_id)) AS first")
    )
    best_matches = (
        matches.join(first_customers, "known_id")
        .groupBy(*PLACE)
        .agg(
            expr("min_by(first, (-score, first)) AS first"),
            F.max("score").alias("score"),
        )
    )
    match_summary = best_matches.join(
        _count_customers(matches, address_customers, PLACE), PLACE
    )
    return (
        prospects.join(materialize(match_summary), PLACE)
        .selectExpr(
            "prospect_id",
            "first.customer_id",
            f"if(first.is_billed, '{BILLING}', '{SERVICE}') AS matched_by",
            "score",
            "n_customers",
        )
        .distinct()
    )


def customer_intent_alerts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return companies that show buying intent and have contacts at a customer address."""
    customers = _get_customer_places(tables, rules)
    intent = summarize_interest(
        qualifying_signals(tables.intent_signals, rules), "company_id"
    )
    contact_addresses = to_places(tables.profiles, "zip", "street", "company_id")
    intent, workplaces, address_index = run_in_parallel(
        tables.spark,
        lambda: materialize(intent),
        lambda: materialize(contact_addresses.groupBy("company_id", *PLACE).count()),
        lambda: AddressIndex(customers),
    )
    workplaces = workplaces.join(intent, "company_id", "left_semi")
    matches, address_customers = _get_matches_and_address_customers(
        address_index, workplaces, customers, rules
    )
    contact_counts = (
        workplaces.join(matches, PLACE, "left_semi")
        .groupBy("company_id")
        .agg(F.sum("count").alias("n_people"))
    )
    customer_counts = _count_customers(
        workplaces.join(matches, PLACE), address_customers, ["company_id"]
    )
    return intent.join(contact_counts, "company_id").join(customer_counts, "company_id")


def link_customers_to_companies(
    tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Link each customer to the directory company with contacts at the most of its addresses.

    Ties are broken by contact count at those addresses, then by lowest company ID. Unmatched
    customers are kept with zero counts. Contacts are aggregated by company and address before the
    address joins, and customers with the same one or two addresses are grouped, so a multi-tenant
    building is evaluated only once.
    """
    customer_addresses = matchback.get_customer_places(tables.customer_sites)
    employees = tables.profiles.join(tables.companies, "company_id", "left_semi")
    employees = (
        to_places(employees, "zip", "street", "company_id")
        .groupBy("company_id", *PLACE)
        .count()
    )
    workplaces, address_index = run_in_parallel(
        tables.spark,
        lambda: materialize(employees),
        lambda: AddressIndex(customer_addresses),
    )
    matches, address_customers = _get_matches_and_address_customers(
        address_index, workplaces, customer_addresses, rules
    )
    address_customers = address_customers.join(matches, "known_id", "left_semi")
    # The min and max IDs identify up to two addresses. A customer with more gets its own group.
    group_key_expr = "(min(known_id) low, max(known_id) high, if(count(*) > 2, customer_id, NULL) own) crowd"
    customer_groups = materialize(
        address_customers.groupBy("customer_id").agg(expr(group_key_expr))
    )
    links = materialize(
        workplaces.join(matches, PLACE)
        .join(
            materialize(
                distinct_keys(
                    address_customers.join(customer_groups, "customer_id"),
                    _KNOWN_ADDRESS_KEY,
                )
            ),
            "known_id",
        )
        .select(*_KNOWN_ADDRESS_KEY, *workplaces.columns)
    )
    pair_keys = ["crowd", "company_id"]
    address_counts = links.groupBy(*pair_keys).agg(
        count_distinct("known_id").alias("n_places")
    )
    distinct_workplaces = links.drop("known_id").distinct()
    contact_counts = distinct_workplaces.groupBy(*pair_keys).agg(
        F.sum("count").alias("n_people")
    )
    best_match_expr = "min_by((company_id, n_places, n_people), (-n_places, -n_people, company_id)) AS best"
    best_matches = (
        address_counts.join(contact_counts, pair_keys)
        .groupBy("crowd")
        .agg(count("*").alias("n_companies"), expr(best_match_expr))
        .select("crowd", "n_companies", "best.*")
    )
    count_columns = ["n_places", "n_people"]
    company_columns = ["company_name", "industry_codes", "revenue"]
    companies = tables.companies.select("company_id", *company_columns)
    enriched_matches = materialize(best_matches.join(companies, "company_id"))
    return (
        distinct_keys(tables.customer_sites, ["customer_id"])
        .join(customer_groups.join(enriched_matches, "crowd"), "customer_id", "left")
        .fillna(0, ["n_companies", *count_columns])
        .select(
            "customer_id", "n_companies", "company_id", *count_columns, *company_columns
        )
    )


def flag_customer_companies(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all companies, with ``is_customer`` true if any contact is at a customer address."""
    suppression_index = matchback.build_suppression_index(
        _get_customer_places(tables, rules)
    )
    profiles = matchback.with_address_hits(
        tables.profiles, suppression_index, rules.address_threshold
    )
    customer_companies = distinct_keys(
        profiles.where(has_address_hit(*CUSTOMER_KINDS)), ["company_id"]
    )
    flagged = tables.companies.join(
        customer_companies.selectExpr("*", "true is_customer"), "company_id", "left"
    )
    return flagged.fillna({"is_customer": False})


def _get_customer_places(tables: Tables, rules: Rules) -> DataFrame:
    return matchback.get_customer_places(
        tables.customer_sites, matchback.get_customer_kinds(rules)
    )


def _get_matches_and_address_customers(
    address_index: AddressIndex,
    addresses: DataFrame,
    customers: DataFrame,
    rules: Rules,
) -> list[DataFrame]:
    """Return the matches for ``addresses`` in the index, and the customers at each ``known_id``.

    ``is_billed`` is true when the address is only a billing address for that customer, not a
    service address.
    """
    address_customers = (
        customers.join(address_index.spellings, PLACE)
        .groupBy(col("id").alias("known_id"), "customer_id")
        .agg(bool_and(col("kind") != SERVICE).alias("is_billed"))
    )
    return run_in_parallel(
        addresses.sparkSession,
        lambda: materialize(address_index.matches(addresses, rules.address_threshold)),
        lambda: materialize(address_customers),
    )


def _count_customers(
    matches: DataFrame, address_customers: DataFrame, keys: list[str]
) -> DataFrame:
    counts = count_linked_members(
        matches, address_customers, keys, "known_id", "customer_id"
    )
    return counts.withColumnRenamed("n_members", "n_customers")
