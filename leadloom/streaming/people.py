"""Streaming jobs for contacts and profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leadloom.functions.text import clean_zip
from leadloom.operators.matchback import matchback_status, with_address_hits
from leadloom.operators.search import (
    deduplicate_contacts,
    meets_contact_criteria,
    reachable,
)
from leadloom.operators.titles import match_any_wanted_title
from leadloom.plans.screening import build_known_place_index
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.tables import Tables
from leadloom.streaming.job import StreamJob, AggregationJob


class Matchback(StreamJob):
    """Routes incoming profiles to the ``new`` or ``suppressed`` table by matchback status.

    The customer and prospect lists are read once, when the job is created.
    """

    source = "profiles"
    schema = "contact_id bigint, company_id bigint, zip string, status string"

    def __init__(self, tables: Tables, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(tables, folder, rules)
        self._book = build_known_place_index(tables, rules)
        self.new = self.table("new", self.schema)
        self.suppressed = self.table("suppressed", self.schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("contact_id", "company_id", "street", "zip")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        screened_df = with_address_hits(
            batch, self._book, self.rules.address_threshold
        ).select(
            "contact_id",
            "company_id",
            clean_zip("zip").alias("zip"),
            matchback_status().alias("status"),
        )
        run_in_parallel(
            batch.sparkSession,
            lambda: self.new.add(screened_df.where("status = 'new'"), batch_id),
            lambda: self.suppressed.add(screened_df.where("status != 'new'"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.new.read().unionByName(self.suppressed.read())


class CompanyBestContact(AggregationJob):
    """Tracks each company's top-scoring contact and its number of qualifying contacts.

    A contact qualifies if it meets the contact criteria, is reachable and matches a target title.
    """

    source = "contacts"
    schema = "company_id bigint, contact_id bigint, job_title string, title_score int, n_contacts bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_df = reachable(
            stream.where(meets_contact_criteria(self.rules)).where(
                "company_id IS NOT NULL"
            )
        )
        return deduplicate_contacts(
            eligible_df.select("company_id", "contact_id", "job_title")
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        contacts = self.detach(batch)
        matched_df = match_any_wanted_title(
            contacts, self.tables.targets, self.rules.title_threshold
        )
        return matched_df.selectExpr(
            *contacts.columns, "title_score", "1 AS n_contacts"
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        best = expr(
            "min_by((contact_id, job_title, title_score), (-title_score, contact_id))"
        )
        merged_df = aggregates.groupBy("company_id").agg(
            best.alias("best"), F.sum("n_contacts").alias("n_contacts")
        )
        return merged_df.select("company_id", "best.*", "n_contacts")
