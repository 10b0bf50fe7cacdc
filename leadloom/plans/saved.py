"""Jobs that run on saved vendor responses, without purchasing the data again."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    sha2,
    struct,
    when,
)

from leadloom.operators.key_filter import sparse_left_join
from leadloom.operators.matchback import matchback_status
from leadloom.operators.profiles import get_latest_records, merge_profiles
from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.rows import distinct_keys
from leadloom.operators.search import reachable
from leadloom.operators.titles import build_title_match_lookup, with_target_title_score
from leadloom.plans.pull import LeadPull
from leadloom.plans.screening import with_known_place_hits
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.csv_files import write_leads_csv
from leadloom.sources.lasting import publish_table
from leadloom.sources.responses import (
    RECENCY_COLUMNS,
    REJECTED,
    classify_responses,
    extract_first_enriched_contacts,
    flatten_contact_responses,
    flatten_enrich_responses,
    get_latest_full_profiles,
    get_rejected_responses,
)
from leadloom.sources.scratch import materialize, materialize_with_metrics
from leadloom.sources.tables import Tables


class SavedResponsePull(LeadPull):
    """A pull that uses the latest search results and profiles from saved responses."""

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(
            get_latest_full_profiles(self.tables.saved_responses, raw_zip=True)
        )

    def profiles_of(self, contacts: DataFrame) -> DataFrame:
        return self.profiles

    @cached_property
    def found(self) -> DataFrame:
        search_results = (
            flatten_contact_responses(self.tables.saved_responses)
            .where("contact_id IS NOT NULL AND company_id IS NOT NULL")
            .join(self.requests.select(*REQUEST_KEY, "pull"), REQUEST_KEY)
        )
        latest = get_latest_records(
            search_results.drop("page"), [*REQUEST_KEY, "contact_id"]
        )
        return materialize(latest.drop(*RECENCY_COLUMNS))

    def _found_with_title_fits(self) -> DataFrame:
        search_results, _ = run_in_parallel(
            self.tables.spark, lambda: self.found, lambda: self.profiles
        )
        title_lookup = build_title_match_lookup(
            search_results, self.tables.targets, self.rules.title_threshold
        )
        return search_results.join(title_lookup, "job_title", "left")


def run_saved_response_pull(
    tables: Tables, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select leads from saved responses and return them.

    Writes the leads as CSV to ``<output_dir>/leads`` and the rejected responses to
    ``<output_dir>/rejected``.
    """
    leads, _ = run_in_parallel(
        tables.spark,
        lambda: materialize(SavedResponsePull(tables, rules).leads()),
        lambda: quarantine_responses(tables.saved_responses, f"{output_dir}/rejected"),
    )
    write_leads_csv(leads, f"{output_dir}/leads")
    return leads


def quarantine_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the rejected responses to ``path`` with their bodies unchanged, and return them."""
    return publish_table(get_rejected_responses(responses), path)


def triage_responses(responses: DataFrame, path: str) -> DataFrame:
    """Classify the responses, parsing each once, and quarantine rejected ones under ``path``."""
    is_rejected = col("outcome") == REJECTED
    rejected_body = when(is_rejected, col("body"))
    classified = materialize(
        classify_responses(responses).withColumn("body", rejected_body)
    )
    publish_table(classified.where(is_rejected).select(*responses.columns), path)
    return classified.drop("body")


def upsert_profiles(profiles: DataFrame, responses: DataFrame, path: str) -> DataFrame:
    """Upsert saved enrichments into the profiles and publish the current version of ``path``.

    Returns that table with each row's ``action``, which describes this run and is not persisted.
    """
    merged = merge_profiles(profiles, flatten_enrich_responses(responses))
    changes = merged.select("contact_id", "action").where("action != 'kept'")
    changes, n_changes = materialize_with_metrics(changes, count("*"))
    published = publish_table(merged.drop("action"), path)
    return sparse_left_join(published, changes, ["contact_id"], n_changes).fillna(
        {"action": "kept"}
    )


def rebuild_profile_table(responses: DataFrame, path: str) -> DataFrame:
    """Write each contact's latest saved enrichment as a profile table that pulls can run on."""
    profiles = get_latest_full_profiles(responses).selectExpr(
        "*", "string(NULL) AS company_text"
    )
    return publish_table(profiles, path)


def enrichment_spend_audit(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count enrichment calls by UTC day and outcome, deduplicating calls saved more than once.

    A call is failed, empty, or a repeat of an already enriched contact. Any other call is
    classified as customer, prospect or new by the address in its first record.
    """
    call_date = expr(
        "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS call_date"
    )
    calls = materialize(
        extract_first_enriched_contacts(tables.saved_responses)
        .withColumn("body", sha2("body", 256))
        .groupBy(
            "fetched_at", "status_code", "body", "is_ok", "contact_id", "street", "zip"
        )
        .agg(F.min("response_id").alias("response_id"), call_date)
        .drop("body")
    )
    earliest = F.min(struct("fetched_at", "response_id", "call_date", "street", "zip"))
    first_calls = (
        calls.where("contact_id IS NOT NULL")
        .groupBy("contact_id")
        .agg(earliest.alias("first"))
    )
    status_conditions = {
        f"n_{name}": matchback_status() == name
        for name in ("customer", "prospect", "new")
    }
    status_counts = (
        with_known_place_hits(first_calls.select("first.*"), tables, rules)
        .groupBy("call_date")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
    )
    daily_counts = calls.groupBy("call_date").agg(
        expr("count(*) AS n_calls"),
        expr("count_if(NOT is_ok) AS n_failed"),
        expr("count_if(is_ok AND contact_id IS NULL) AS n_empty"),
    )
    repeat_count_expr = (
        f"n_calls - n_failed - n_empty - {' - '.join(status_conditions)} AS n_repeat"
    )
    all_counts = daily_counts.join(status_counts, "call_date", "left").fillna(0)
    return all_counts.selectExpr(
        *daily_counts.columns, repeat_count_expr, *status_conditions
    )


def enrichment_backlog(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the reachable search results with a wanted title and no successful enrichment."""
    responses = tables.saved_responses
    search_results = materialize(
        reachable(flatten_contact_responses(responses)).where("contact_id IS NOT NULL")
    )
    title_lookup = build_title_match_lookup(
        search_results, tables.targets, rules.title_threshold
    )
    enriched_ids = distinct_keys(flatten_enrich_responses(responses), ["contact_id"])
    return (
        with_target_title_score(
            search_results.join(title_lookup, "job_title", "left"), tables.targets
        )
        .where("has_wanted_title")
        .groupBy("contact_id")
        .agg(
            count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_seen_at"),
        )
        .join(enriched_ids, "contact_id", "left_anti")
    )
