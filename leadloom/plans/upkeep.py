"""Incremental store updates between data deliveries, without full table rewrites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, struct, when

from leadloom.functions.text import clean_zip
from leadloom.operators.profiles import UPDATED_FIELDS, get_latest_enrichments
from leadloom.plans.customers import converted_prospects
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.responses import flatten_enrich_responses
from leadloom.sources.scratch import materialize, materialize_with_metrics
from leadloom.sources.store import StoredTables, update_store


def apply_enrichments(tables: StoredTables, responses: DataFrame) -> DataFrame:
    """Upsert each contact's latest saved enrichment into the store and return the changes.

    An enrichment overwrites ``UPDATED_FIELDS``, even with nulls, and preserves all other columns.
    Only ``inserted`` or ``updated`` profiles are written; ZIPs are normalized before comparison.
    Each change is returned with its ``action`` and ``changed_fields``. The upsert is idempotent:
    reapplying the same responses returns no rows. Reopen the store to read the updated data.
    """
    latest = get_latest_enrichments(flatten_enrich_responses(responses))
    updates = materialize(
        latest.select("contact_id", struct(*UPDATED_FIELDS).alias("new"))
    )
    stored = tables.of_people("profiles", updates).join(
        updates, "contact_id", "left_semi"
    )
    existing = stored.select(
        "contact_id", struct("*").alias("old"), clean_zip("zip").alias("zip")
    )

    old_values = {
        name: col("zip" if name == "zip" else f"old.{name}") for name in UPDATED_FIELDS
    }
    changed_fields = (
        when(~old.eqNullSafe(col("new")[name]), name)
        for name, old in old_values.items()
    )
    changes, n_changes = materialize_with_metrics(
        updates.join(existing, "contact_id", "left")
        .withColumn("action", expr("if(old IS NULL, 'inserted', 'updated')"))
        .withColumn("changed_fields", concat_ws(",", *changed_fields))
        .where("old IS NULL OR changed_fields != ''"),
        count("*"),
    )
    if n_changes:
        preserved_cols = stored.drop("contact_id", *UPDATED_FIELDS).columns
        upserts = changes.select(
            "contact_id", "new.*", *(col("old")[c].alias(c) for c in preserved_cols)
        )
        update_store(tables.spark, tables.store, "profiles", upserts)
    return changes.select("contact_id", "action", "changed_fields")


def retire_converted_prospects(
    tables: StoredTables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delete prospects that have converted to customers from the store and return them.

    Afterwards, contacts at those addresses are matched only against the customer's address variant.
    """
    converted, n_converted = materialize_with_metrics(
        converted_prospects(tables, rules), count("*")
    )
    if n_converted:
        update_store(tables.spark, tables.store, "prospects", removed=converted)
    return converted
