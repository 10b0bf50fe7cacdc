"""Readers and writers for the manually maintained CSVs: the targeting sheet and the branch list."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from leadloom.errors import InputError
from leadloom.functions.text import clean_zip, quoted, trim_to_null
from leadloom.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from leadloom.sources.schemas import TABLES, require_columns

CODES_HEADER = "industrycodes"

# Mappings from table column name to CSV header.
TARGET_HEADERS = {
    "region_id": "Regnum",
    "pull_type": "pulltype",
    "industry": "Industry",
    "industry_codes": CODES_HEADER,
    "titles": "Titles",
    "pct": "Percentages",
    "contacts_per_site": "Contacts per site",
}
BRANCH_HEADERS = {
    "branch_id": "BRCODE",
    "region_id": "REGNUM",
    "branch_zip": "BRZIPCODE",
    "am_count": "budgetam",
}
_TARGET_ID_HEADER = {"target_id": "target_id"}

_MAX_ERROR_EXAMPLES = 10


def read_targets(
    spark: SparkSession, path: str, codes_heading: str = CODES_HEADER
) -> DataFrame:
    """Read the targeting sheet as the ``targets`` table, regardless of column order.

    Row order matters because a region's first row determines its pull type. ``target_id``
    preserves that order: it comes from the CSV column of that name, or else the row number.
    Headers must match exactly. ``codes_heading`` overrides the header for the industry codes.
    """
    raw_df = _read_csv_as_strings(spark, path)
    headers = TARGET_HEADERS | {"industry_codes": codes_heading}
    if "target_id" in raw_df.columns:
        targets = _apply_schema(raw_df, "targets", _TARGET_ID_HEADER | headers, path)
        _require_unique_key(targets, "target_id", path)
        return targets
    if len(raw_df.inputFiles()) > 1:
        raise InputError(
            f"{path} holds several files, so its rows need a target_id column"
        )
    # A multi-line CSV file is never split, so the ids are consecutive from 0 in file order.
    row_number = (monotonically_increasing_id() + 1).alias("target_id")
    return _apply_schema(raw_df, "targets", headers, path).select(row_number, "*")


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    """Read the branch list as the ``branches`` table, raising on a duplicate or null branch id.

    ``branch_zip`` keeps the raw value; ``zip`` is the normalized one.
    """
    branches = _apply_schema(
        _read_csv_as_strings(spark, path), "branches", BRANCH_HEADERS, path
    )
    _require_unique_key(branches, "branch_id", path)
    return branches.withColumn("zip", clean_zip("branch_zip"))


def write_targets(targets: DataFrame, path: str, keep_ids: bool = True) -> None:
    """Write the ``targets`` table as CSV. Without ids, write one file sorted by ``target_id``."""
    if keep_ids:
        _write_sheet(targets, _TARGET_ID_HEADER | TARGET_HEADERS, path)
    else:
        _write_sheet(
            targets.coalesce(1).sortWithinPartitions("target_id"), TARGET_HEADERS, path
        )


def write_branches(branches: DataFrame, path: str) -> None:
    """Write the ``branches`` table as CSV."""
    _write_sheet(branches, BRANCH_HEADERS, path)


def _write_sheet(df: DataFrame, headers: Mapping[str, str], path: str) -> None:
    df.select(*headers).toDF(*headers.values()).write.options(**WRITE_OPTIONS).csv(path)


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, since schema inference would strip leading zeros from ZIPs."""
    return spark.read.options(**READ_OPTIONS, enforceSchema=False).csv(path)


def _apply_schema(
    df: DataFrame, table: str, headers: Mapping[str, str], path: str
) -> DataFrame:
    """Select each column by its name, or else its CSV header, and cast it to its declared type."""
    resolved = {
        name: name if name in df.columns else header for name, header in headers.items()
    }
    require_columns(df.columns, resolved.values(), path)
    dtypes = {header: TABLES[table][name] for name, header in resolved.items()}
    casts = {
        name: _number(name, dtype)
        for name, dtype in dtypes.items()
        if dtype != "string"
    }

    invalid_values = (
        when(isnull(parsed), trim_to_null(quoted(header))).alias(header)
        for header, parsed in casts.items()
    )
    for row in df.select(*invalid_values).dropna("all").take(1):
        header, value = next(
            cell for cell in row.asDict().items() if cell[1] is not None
        )
        raise InputError(
            f"{path}: {header} must be of type {dtypes[header]}, but holds {value!r}"
        )
    return df.withColumns(casts).select(*resolved.values()).toDF(*resolved)


def _number(header: str, dtype: str) -> Column:
    # Spreadsheets export integers as "3.0" when the column has missing values.
    return regexp_replace(
        trim_to_null(quoted(header)), r"(?<=[0-9])\.0+\z", ""
    ).try_cast(dtype)


def _require_unique_key(df: DataFrame, key: str, path: str) -> None:
    invalid_keys = df.groupBy(key).count().where(f"count > 1 OR {key} IS NULL")
    examples = [row[key] for row in invalid_keys.orderBy(key).take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise InputError(f"{path} has a repeated or missing {key}, such as {examples}")
