"""Filters and search operators for the contact directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from leadloom.functions.text import clean_zip, comma_items
from leadloom.operators.industries import is_industry_accepted
from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.radius import (
    PERSON_AND_HQ_ZIP_COLUMNS,
    join_branches_within_radius,
)
from leadloom.rules import DEFAULT_RULES, Rules


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate on ``contact_id``. Rows with the same ID are assumed to be identical."""
    return contacts.dropDuplicates(["contact_id"])


def meets_contact_criteria(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the contact-level filter on department, country, management level and accuracy."""
    return (
        (col("department") == rules.department)
        & (col("country") == rules.country)
        & col("management_level").isin(*rules.management_levels)
        & (col("accuracy_score") >= rules.min_accuracy)
    )


def meets_revenue_floor(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a company meets the minimum revenue."""
    return col("revenue") >= rules.min_revenue


def is_reachable() -> Column:
    """Return whether the vendor has an email or mobile number for the contact; never null."""
    return expr("(has_email OR has_mobile_phone) IS TRUE")


def reachable(contacts: DataFrame) -> DataFrame:
    """Keep contacts that have an email or a mobile number."""
    return contacts.where(is_reachable())


def prepare_employers(companies: DataFrame) -> DataFrame:
    """Select the company search columns, with a cleaned ``hq_zip`` and industry ``codes`` array."""
    return companies.select(
        "company_id",
        "company_name",
        "revenue",
        clean_zip("hq_zip").alias("hq_zip"),
        comma_items("industry_codes").alias("codes"),
    )


def with_employer(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean each contact's ``zip`` and left join the columns from :func:`prepare_employers`."""
    cleaned_contacts = contacts.withColumn("zip", clean_zip("zip"))
    return cleaned_contacts.join(prepare_employers(companies), "company_id", "left")


def filter_qualified_contacts(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated contacts that satisfy :func:`meets_contact_criteria`."""
    return deduplicate_contacts(contacts.where(meets_contact_criteria(rules)))


def filter_eligible_contacts(
    contacts: DataFrame, companies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return qualified contacts whose company meets the revenue floor, with employer columns."""
    qualified = with_employer(filter_qualified_contacts(contacts, rules), companies)
    return qualified.where(meets_revenue_floor(rules))


def aggregate_eligible_cohorts(
    contacts: DataFrame,
    companies: DataFrame,
    group_key: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count eligible contacts per company and ``group_key`` as ``n_contacts``.

    The employer columns are joined after aggregating, which reduces the row count most for the
    largest companies.
    """
    grouped = filter_qualified_contacts(contacts, rules).groupBy(
        "company_id", group_key
    )
    counts = grouped.agg(count("*").alias("n_contacts"))
    return counts.join(
        prepare_employers(companies).where(meets_revenue_floor(rules)), "company_id"
    )


def route_to_requests(
    df: DataFrame,
    requests: DataFrame,
    reach: DataFrame,
    zip_columns: Sequence[str] = PERSON_AND_HQ_ZIP_COLUMNS,
) -> DataFrame:
    """Join each row to every request that matches on branch radius and industry."""
    criteria = requests.select(
        *REQUEST_KEY, comma_items("industry_codes").alias("wanted_codes")
    )
    pairs = join_branches_within_radius(df, reach, zip_columns).join(
        criteria, "branch_id"
    )
    return pairs.where(is_industry_accepted()).select(*REQUEST_KEY, *df.columns)


def search_contacts(
    requests: DataFrame,
    people: DataFrame,
    reach: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find each request's eligible contacts by industry and by contact or headquarters ZIP radius.

    ``people`` must hold qualified contacts joined to their employer. Its columns are preserved.
    """
    return route_to_requests(people.where(meets_revenue_floor(rules)), requests, reach)


def search_company_contacts(
    request_companies: DataFrame, people: DataFrame
) -> DataFrame:
    """Find the contacts at each request's specified companies, regardless of location."""
    company_keys = request_companies.select(*REQUEST_KEY, "company_id")
    # The optimizer pushes a semi-join below other joins on the contacts, reducing their input too.
    employees = people.join(company_keys, "company_id", "left_semi")
    return employees.join(company_keys, "company_id").select(
        *REQUEST_KEY, *people.columns
    )
