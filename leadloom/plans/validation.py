"""Pre-run data quality checks for rows that would silently drop leads or bypass the matchback."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull

from leadloom.functions.text import clean_zip, first_word
from leadloom.operators.rows import union_batches
from leadloom.session import run_in_parallel
from leadloom.sources.lasting import publish_table
from leadloom.sources.tables import Tables


class DataQualityCheck(NamedTuple):
    """A validation rule for one column, with a function that returns the rows violating it."""

    table: str
    column: str
    rule: str
    offenders: Callable[[Tables], DataFrame]

    @property
    def subject(self) -> str:
        """The checked column, as ``table.column``."""
        return f"{self.table}.{self.column}"


def _zip_centroid_check(table: str, column: str) -> DataQualityCheck:
    """Build a check for ZIPs with no centroid, which cannot be matched to a branch."""

    def find_invalid_rows(tables: Tables) -> DataFrame:
        known_zips = tables.zip_centroids.selectExpr("zip AS known")
        return tables[table].join(
            known_zips, clean_zip(column) == col("known"), "left_anti"
        )

    return DataQualityCheck(table, column, "unplaced", find_invalid_rows)


def _matchable_address_check(
    table: str, column: str, zip_column: str
) -> DataQualityCheck:
    """Build a check for addresses that are blank or have no ZIP, which can never match."""

    def find_invalid_rows(tables: Tables) -> DataFrame:
        return tables[table].where(
            (first_word(column) == "") | isnull(clean_zip(zip_column))
        )

    return DataQualityCheck(table, column, "unmatchable", find_invalid_rows)


def _foreign_key_check(table: str, column: str, parent_table: str) -> DataQualityCheck:
    """Build a check for foreign keys missing from the parent table, which a join would drop."""

    def find_invalid_rows(tables: Tables) -> DataFrame:
        return tables[table].join(tables[parent_table], column, "left_anti")

    return DataQualityCheck(table, column, "dangling", find_invalid_rows)


def _numeric_range_check(table: str, column: str, valid_range: str) -> DataQualityCheck:
    """Build a check for null or out-of-range values, which would distort the quotas."""

    def find_invalid_rows(tables: Tables) -> DataFrame:
        return tables[table].where(f"({column} {valid_range}) IS NOT TRUE")

    return DataQualityCheck(table, column, "bad_number", find_invalid_rows)


CHECKS = (
    _zip_centroid_check("branches", "branch_zip"),
    _zip_centroid_check("companies", "hq_zip"),
    _zip_centroid_check("contacts", "zip"),
    _matchable_address_check("profiles", "street", "zip"),
    _matchable_address_check("customer_sites", "service_address", "service_zip"),
    _matchable_address_check("prospects", "street", "zip"),
    _foreign_key_check("contacts", "company_id", "companies"),
    _foreign_key_check("intent_signals", "company_id", "companies"),
    _foreign_key_check("contacts", "contact_id", "profiles"),
    _foreign_key_check("branches", "region_id", "targets"),
    _foreign_key_check("targets", "region_id", "branches"),
    _numeric_range_check("branches", "am_count", ">= 0"),
    _numeric_range_check("targets", "pct", "BETWEEN 0 AND 100"),
)


def validate_inputs(tables: Tables, quarantine_path: str) -> DataFrame:
    """Validate the input schemas, quarantine invalid rows, and return row counts per check.

    A schema mismatch raises :class:`InputError`. The quarantine table stores each invalid row as
    JSON in ``record``, with its ``subject`` and ``rule``.
    """
    checked_tables = sorted({check.table for check in CHECKS})
    input_tables = ["zip_centroids", *checked_tables]
    run_in_parallel(
        tables.spark, *(partial(tables.verified, name) for name in input_tables)
    )

    def build_quarantine_records(check: DataQualityCheck) -> DataFrame:
        return check.offenders(tables).selectExpr(
            f"'{check.subject}' AS subject",
            f"'{check.rule}' AS rule",
            "to_json(struct(*)) AS record",
        )

    def count_checked_rows(table: str) -> DataFrame:
        labels = ", ".join(
            f"('{c.subject}', '{c.rule}')" for c in CHECKS if c.table == table
        )
        row_count = tables[table].agg(count("*").alias("n_rows"))
        return row_count.selectExpr(
            f"inline(array({labels})) AS (subject, rule)", "n_rows"
        )

    quarantine = publish_table(
        union_batches(*map(build_quarantine_records, CHECKS)), quarantine_path
    )
    invalid_counts = quarantine.groupBy("subject").agg(count("*").alias("n_bad"))
    return (
        union_batches(*map(count_checked_rows, checked_tables))
        .join(invalid_counts, "subject", "left")
        .fillna({"n_bad": 0})
    )
