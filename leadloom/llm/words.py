"""Cutting texts into words with built-in functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# A word runs between ASCII white space. A term also ends at ASCII punctuation.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """The words of a text, unchanged. A null text has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """The terms of a text, with A to Z in lower case. A null text has none."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(TERM_PATTERN), 0
    )


def lower_ascii(text: Column | str) -> Column:
    """A text with A to Z in lower case, and every other character as it was."""
    return translate(text, ascii_uppercase, ascii_lowercase)
