"""Matchback: identify people whose address matches an existing customer or prospect.

People are matched on their own ``street`` and raw ``zip``. The employer's address is not used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from leadloom.functions.text import clean_zip, quoted
from leadloom.operators.addresses import PLACE, AddressIndex, to_places
from leadloom.operators.columns import normalize_zips
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.scratch import materialize

SERVICE = "service"
BILLING = "billing"
LEGACY_BILLING = "legacy_billing"
PROSPECT = "prospect"

# Maps each kind of customer address to its (ZIP column, address column).
_CUSTOMER_PLACES = {
    SERVICE: ("service_zip", "service_address"),
    BILLING: ("billing_zip", "billing_address"),
    LEGACY_BILLING: ("service_zip", "billing_address"),
}
CUSTOMER_KINDS = tuple(_CUSTOMER_PLACES)

HIT_FLAGS = {kind: f"{kind}_hit" for kind in (*CUSTOMER_KINDS, PROSPECT)}


def get_customer_kinds(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the kinds of customer address to match against under ``rules``."""
    if not rules.check_billing:
        return [SERVICE]
    return [SERVICE, BILLING if rules.billing_key == "billing_zip" else LEGACY_BILLING]


def get_customer_places(
    customer_sites: DataFrame, kinds: Sequence[str] = (SERVICE, BILLING)
) -> DataFrame:
    """Unpivot each site's addresses of the given kinds, with ``customer_id`` and ``kind``."""
    stack_args = ", ".join(
        f"'{kind}', {', '.join(_CUSTOMER_PLACES[kind])}" for kind in kinds
    )
    stacked = customer_sites.selectExpr(
        "customer_id", f"stack({len(kinds)}, {stack_args}) AS (kind, zip, address)"
    )
    return to_places(stacked, *PLACE, "customer_id", "kind")


def get_prospect_places(prospects: DataFrame) -> DataFrame:
    """Return each prospect's address, with ``prospect_id`` and ``kind``."""
    return to_places(prospects, "zip", "street", "prospect_id").withColumn(
        "kind", lit(PROSPECT)
    )


def build_suppression_index(
    *places: DataFrame, near: DataFrame | None = None
) -> AddressIndex:
    """Build a single index of customer and prospect addresses, grouped by ``kind``."""
    return AddressIndex(union_batches(*places), ["kind"], near=near)


def with_address_hits(
    people: DataFrame,
    book: AddressIndex,
    threshold: int = DEFAULT_RULES.address_threshold,
    zip_column: str = "zip",
) -> DataFrame:
    """Add a ``<kind>_hit`` flag per address kind, true if the person's address matches one."""
    hits = (
        book.hits(to_places(people, zip_column, "street"), threshold, enough=threshold)
        .groupBy(expr("zip AS clean_zip"), expr("address AS street"))
        .agg(
            *(
                expr(f"bool_or(kind = '{kind}') AS {flag}")
                for kind, flag in HIT_FLAGS.items()
            )
        )
    )
    return (
        people.withColumn("clean_zip", clean_zip(zip_column))
        .join(materialize(hits), ["clean_zip", "street"], "left")
        .selectExpr(
            *map(quoted, people.columns),
            *(f"{flag} IS TRUE AS {flag}" for flag in HIT_FLAGS.values()),
        )
    )


def has_address_hit(*kinds: str) -> Column:
    """Return a predicate for a match on any of ``kinds``. Use after :func:`with_address_hits`."""
    return expr(" OR ".join(HIT_FLAGS[kind] for kind in kinds))


def matchback_status() -> Column:
    """Classify each row as ``customer``, ``prospect`` or ``new``, in that order of precedence.

    Use after :func:`with_address_hits`.
    """
    status = when(has_address_hit(*CUSTOMER_KINDS), "customer").when(
        has_address_hit(PROSPECT), "prospect"
    )
    return status.otherwise("new")


def suppress_known_addresses(
    people: DataFrame,
    book: AddressIndex,
    threshold: int = DEFAULT_RULES.address_threshold,
) -> DataFrame:
    """Drop people who match any indexed address. People without a usable address are kept."""
    flagged = with_address_hits(people, book, threshold)
    return flagged.where(~has_address_hit(*HIT_FLAGS)).drop(*HIT_FLAGS.values())


def suppress_customers(
    people: DataFrame, customer_sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop people at a customer's service or billing address, unless matchback is disabled."""
    if not rules.matchback:
        return people
    address_index = build_suppression_index(
        get_customer_places(customer_sites, get_customer_kinds(rules))
    )
    return suppress_known_addresses(people, address_index, rules.address_threshold)


def suppress_prospects(
    people: DataFrame, prospects: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop people at a prospect's address, unless matchback is disabled."""
    if not rules.matchback:
        return people
    return suppress_known_addresses(
        people,
        build_suppression_index(get_prospect_places(prospects)),
        rules.address_threshold,
    )


def filter_customers_by_zip(customer_sites: DataFrame, people: DataFrame) -> DataFrame:
    """Return the sites whose service or billing ZIP appears in ``people``, with normalized ZIPs."""
    zips = _distinct_normalized_zips(people).withColumn("in_use", lit(True))
    return (
        normalize_zips(customer_sites, ["service_zip", "billing_zip"])
        .join(zips.toDF("service_zip", "is_served_there"), "service_zip", "left")
        .join(zips.toDF("billing_zip", "is_billed_there"), "billing_zip", "left")
        .where("is_served_there OR is_billed_there")
        .select(*customer_sites.columns)
    )


def filter_prospects_by_zip(prospects: DataFrame, people: DataFrame) -> DataFrame:
    """Return the prospects whose ZIP appears in ``people``, with normalized ZIPs."""
    matched = normalize_zips(prospects, ["zip"]).join(
        _distinct_normalized_zips(people), "zip", "left_semi"
    )
    return matched.select(*prospects.columns)


def _distinct_normalized_zips(people: DataFrame) -> DataFrame:
    return materialize(
        normalize_zips(distinct_keys(people, ["zip"]), ["zip"]).distinct()
    )
