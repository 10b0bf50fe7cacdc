"""Transforms that clean or derive a column and keep every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadloom.functions.similarity import token_set_score
from leadloom.functions.text import (
    clean_zip,
    first_word,
    industry_keyword,
    printed_id,
    quoted,
)
from leadloom.rules import DEFAULT_RULES


def normalize_zips(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize ZIP columns to the format used by all joins."""
    return rows.withColumns({column: clean_zip(quoted(column)) for column in columns})


def score_pairs(rows: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Add ``score``, the token-set score of two text columns."""
    return rows.withColumn("score", token_set_score(left_column, right_column))


def flag_address_matches(
    rows: DataFrame,
    left_column: str,
    right_column: str,
    threshold: int = DEFAULT_RULES.address_threshold,
) -> DataFrame:
    """Add ``score`` and ``is_match`` for two address columns.

    Addresses match if their first words, usually house numbers, are identical and their score
    meets the threshold. A null or blank address never matches.
    """
    left_word = first_word(quoted(left_column))
    right_word = first_word(quoted(right_column))
    is_match = (
        (left_word == right_word) & (left_word != "") & (col("score") >= threshold)
    )
    return score_pairs(rows, left_column, right_column).withColumn("is_match", is_match)


def with_company_id(rows: DataFrame, column: str = "company") -> DataFrame:
    """Add ``company_id`` from the ``id`` field of a company struct column."""
    return rows.withColumn("company_id", col(column)["id"].try_cast("bigint"))


def company_id_from_text(rows: DataFrame, column: str = "company_text") -> DataFrame:
    """Add ``parsed_id``, the id parsed from a stringified company record."""
    return rows.withColumn("parsed_id", printed_id(quoted(column)))


def with_industry_keyword(rows: DataFrame, column: str = "industry") -> DataFrame:
    """Add ``keyword`` from an industry column formatted as ``Sector,keyword``."""
    return rows.withColumn("keyword", industry_keyword(quoted(column)))
