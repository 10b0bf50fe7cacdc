"""Refresh delivered leads with newer enrichments."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from leadloom.operators.profiles import merge_profiles
from leadloom.operators.quotas import REQUEST_KEY
from leadloom.plans.pull import LEAD_FIELDS, LEAD_SCHEMA, LeadPull
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.csv_files import write_leads_csv
from leadloom.sources.files import literal
from leadloom.sources.lasting import VersionedOutput, publish_table
from leadloom.sources.responses import flatten_enrich_responses
from leadloom.sources.scratch import materialize, materialize_with_metrics
from leadloom.sources.tables import Tables

WITHDRAWN = "withdrawn"
ADDED = "added"
UPDATED = "updated"

_LEAD_KEY = [*REQUEST_KEY, "contact_id"]


class RefreshedPull(LeadPull):
    """A rerun of a pull, with each contact's latest saved enrichment merged into their profile.

    Enrichments do not affect search records, so the plan and search results of ``pull`` are reused.
    """

    def __init__(self, pull: LeadPull):
        super().__init__(pull.tables, pull.rules)
        self.stored_plan = pull.stored_plan
        self.shortlist = pull.shortlist

    def profiles_of(self, contacts: DataFrame) -> DataFrame:
        return merge_profiles(super().profiles_of(contacts), self._enrichments)

    @cached_property
    def _enrichments(self) -> DataFrame:
        records = flatten_enrich_responses(self.tables.saved_responses)
        return materialize(records.join(self.shortlist, "contact_id", "left_semi"))


def refresh_leads(tables: Tables, path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Update the delivered leads under ``path`` and return the changes from :func:`diff_leads`.

    The leads are stored in the table ``<path>/leads``. If it does not exist, it is initialized from
    the monthly pull on the stored profiles. Changes are written to ``<path>/changes`` as CSV before
    the table is updated, so if a run fails in between, the next one reports them again. The refresh
    is idempotent: a rerun with the same responses finds no changes and leaves the table untouched.
    """
    spark, table_path = tables.spark, f"{path}/leads"
    monthly_pull = LeadPull(tables, rules)
    refreshed_pull = RefreshedPull(monthly_pull)

    def load_or_init_leads() -> DataFrame:
        if version_dir := VersionedOutput(spark, table_path).current():
            return spark.read.schema(LEAD_SCHEMA).parquet(literal(version_dir))
        return publish_table(monthly_pull.leads(), table_path)

    old_leads, new_leads = run_in_parallel(
        spark, load_or_init_leads, lambda: materialize(refreshed_pull.leads())
    )
    changes, n_changes = materialize_with_metrics(
        diff_leads(old_leads, new_leads), count("*")
    )
    write_leads_csv(changes, f"{path}/changes", n_changes)
    if n_changes:
        publish_table(new_leads, table_path)
    return changes


def diff_leads(old_leads: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Return the added, withdrawn and updated leads, with the ``changed_fields`` of each update.

    Rows hold the new values, except for withdrawn leads, which keep the old ones. A different rank
    within a request does not count as a change.
    """
    old_structs, new_structs = (
        leads.select(*_LEAD_KEY, struct("*").alias(name))
        for name, leads in (("was", old_leads), ("now", new_leads))
    )
    diff_exprs = (
        f"if(was.{name} <=> now.{name}, NULL, '{name}')" for name in LEAD_FIELDS
    )
    return (
        old_structs.join(new_structs, _LEAD_KEY, "full")
        .selectExpr(
            "coalesce(now, was) AS lead",
            f"nvl2(now, nvl2(was, '{UPDATED}', '{ADDED}'), '{WITHDRAWN}') AS change",
            f"if(change = '{UPDATED}', array_compact(array({', '.join(diff_exprs)})), array())"
            " AS changed_fields",
        )
        .where(f"change != '{UPDATED}' OR size(changed_fields) > 0")
        .select("lead.*", "change", "changed_fields")
        .select(
            *("region_id", *_LEAD_KEY, "change", "changed_fields"),
            *("company_id", "title_score", *LEAD_FIELDS),
        )
    )
