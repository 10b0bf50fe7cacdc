"""Contact enrichment from the vendor's full profile records."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from leadloom.errors import InputError
from leadloom.functions.text import clean_zip, match_key, quoted
from leadloom.operators.columns import score_pairs
from leadloom.operators.key_filter import apply_bloom_filter, sparse_left_join
from leadloom.operators.rows import union_batches
from leadloom.operators.search import deduplicate_contacts
from leadloom.rules import DEFAULT_RULES
from leadloom.sources.responses import RECENCY_COLUMNS
from leadloom.sources.schemas import PROFILE_FIELDS
from leadloom.sources.scratch import materialize_with_metrics

# The fields that a newer enrichment overwrites in a stored profile.
UPDATED_FIELDS = ("company_id", "job_title", "email", "phone", "street", "zip")

# The vendor's flags for people under stricter privacy or anti-spam law.
JURISDICTION_FLAGS = (
    "within_eu",
    "within_california",
    "within_canada",
    "has_canadian_email",
)


def project_profile(
    profiles: DataFrame, fields: Iterable[str] = PROFILE_FIELDS
) -> DataFrame:
    """Select profile fields, by default all 61. Missing fields are filled with typed nulls."""
    return profiles.selectExpr(*_field_exprs_or_nulls(fields, profiles.columns))


def enrich_contacts(
    people: DataFrame, profiles: DataFrame, fields: Iterable[str] = PROFILE_FIELDS
) -> DataFrame:
    """Add profile fields to people, and drop those without a profile.

    If both sides have a column, the profile's value takes precedence.
    """
    profile_fields = [name for name in fields if name != "contact_id"]
    base_columns = [name for name in people.columns if name not in profile_fields]
    present_fields = [name for name in profile_fields if name in profiles.columns]
    # Add missing fields after the join to keep them out of the shuffle.
    joined = people.select(*base_columns).join(
        profiles.select("contact_id", *present_fields), "contact_id"
    )
    return joined.selectExpr(
        *map(quoted, base_columns),
        *_field_exprs_or_nulls(profile_fields, present_fields),
    )


def with_profile_details(
    records: DataFrame, people: DataFrame, details: DataFrame | None
) -> DataFrame:
    """Populate the records of ``people`` with the fields in ``details``, if provided."""
    if details is None:
        return records
    fields = [name for name in details.columns if name != "contact_id"]
    matched_details = details.join(people, "contact_id", "left_semi")
    return (
        records.drop(*fields)
        .join(matched_details, "contact_id", "left")
        .select(*records.columns)
    )


def is_contactable() -> Column:
    """Return a predicate for people outside the flagged jurisdictions with a permitted channel."""
    return F.expr(
        f"({' OR '.join(JURISDICTION_FLAGS)}) IS NOT TRUE AND"
        " (has_email OR (has_mobile_phone AND mobile_phone_do_not_call IS NOT TRUE)) IS TRUE"
    )


def callable_phone() -> Column:
    """Return the direct ``phone``, or null if it is on a do-not-call list."""
    return F.expr("if(direct_phone_do_not_call, NULL, phone)")


def get_latest_records(
    records: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest flattened record per key, along with any per-key ``aggregates``."""
    value_columns = [
        name
        for name in records.columns
        if name not in (*keys, *RECENCY_COLUMNS, *aggregates)
    ]
    latest = F.max(struct(*RECENCY_COLUMNS, *value_columns)).alias("latest")
    grouped = records.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "latest.*", *aggregates)


def get_latest_enrichments(enrichments: DataFrame) -> DataFrame:
    """Return the latest flattened enrichment for each non-null ``contact_id``."""
    return get_latest_records(
        enrichments.where("contact_id IS NOT NULL"), ["contact_id"]
    )


def merge_profiles(profiles: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Upsert each person's latest enrichment into the stored profiles, preserving other columns.

    An update overwrites ``UPDATED_FIELDS``, even with nulls. ``action`` records whether a row was
    ``updated``, ``inserted`` or ``kept``. A left join and an anti join replace a full outer join,
    and wide profile rows without an update bypass them to avoid being shuffled.
    """
    update = struct(*UPDATED_FIELDS).alias("update")
    updates = get_latest_enrichments(enrichments).select("contact_id", update)
    updates, n_updates = materialize_with_metrics(updates, count("*"))
    merged_fields = {
        name: F.expr(f"if(update IS NULL, {name}, update.{name})")
        for name in UPDATED_FIELDS
    }
    existing = (
        profiles.withColumn("zip", clean_zip("zip"))
        .transform(sparse_left_join, updates, ["contact_id"], n_updates)
        .withColumns(
            {**merged_fields, "action": F.expr("if(update IS NULL, 'kept', 'updated')")}
        )
        .drop("update")
    )
    existing_ids = apply_bloom_filter(
        profiles.select("contact_id"), updates, ["contact_id"], n_updates
    )
    inserted = updates.join(existing_ids.hint("merge"), "contact_id", "left_anti")
    return union_batches(
        existing, inserted.selectExpr("contact_id", "update.*", "'inserted' action")
    )


def find_profile_conflicts(
    contacts: DataFrame,
    profiles: DataFrame,
    threshold: int = DEFAULT_RULES.title_threshold,
) -> DataFrame:
    """Find people whose profile conflicts with their search record. Missing values are ignored."""

    def build_comparison_struct(name: str) -> Column:
        zip_code = clean_zip("zip").alias("zip")
        email = match_key("email").alias("email")
        return struct("company_id", zip_code, email, "job_title").alias(name)

    search_records = deduplicate_contacts(contacts).select(
        "contact_id", build_comparison_struct("was")
    )
    profile_records = profiles.select(
        "contact_id", build_comparison_struct("now"), "person_has_moved"
    )
    compared = search_records.join(profile_records, "contact_id").selectExpr(
        "contact_id",
        "(was.company_id != now.company_id) IS TRUE AS company_changed",
        "(was.zip != now.zip) IS TRUE AS zip_changed",
        "(was.email != now.email) IS TRUE AS email_changed",
        "(was.job_title != now.job_title) IS TRUE AS title_changed",
        "person_has_moved",
        "was.job_title AS old_title",
        "now.job_title AS new_title",
    )
    any_change = "company_changed OR zip_changed OR email_changed OR title_changed"
    # Score only the changed rows, then clear ``title_changed`` where the titles are a fuzzy match.
    return (
        score_pairs(compared.where(any_change), "old_title", "new_title")
        .withColumn("title_changed", col("title_changed") & (col("score") < threshold))
        .where(any_change)
        .drop("old_title", "new_title", "score")
    )


def _field_exprs_or_nulls(
    fields: Iterable[str], present_fields: Sequence[str]
) -> Iterator[str]:
    for name in fields:
        if name not in PROFILE_FIELDS:
            raise InputError(f"{name} is not a profile field")
        yield (
            name
            if name in present_fields
            else f"CAST(NULL AS {PROFILE_FIELDS[name]}) AS {name}"
        )
