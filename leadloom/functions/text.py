"""Normalization of manually entered text used in join keys and filters.

Each function takes a column name or any SQL string expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_extract, regexp_replace

ZIP_LENGTH = 5


def trim_to_null(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({text}), '')")


def match_key(text: str) -> Column:
    """Normalize a name or email for matching: trimmed, lowercased, and null if blank."""
    return lower(trim_to_null(text))


def digits(text: str) -> Column:
    """Strip non-digits so phone numbers match in any format. Returns null for blank input."""
    return regexp_replace(trim_to_null(text), "[^0-9]+", "")


def clean_zip(raw: str) -> Column:
    """Repair spreadsheet-formatted ZIP codes: ``2134`` and `` 2134.0`` both become ``02134``.

    Longer values such as ZIP+4 are never truncated. Blanks become null, so they never match in
    a join.
    """
    # This runs on every row of the largest tables, and a regular expression is four times slower.
    trimmed = f"trim({raw})"
    zip_code = f"if(endswith({trimmed}, '.0'), left({trimmed}, length({trimmed}) - 2), {trimmed})"
    return expr(
        f"CASE WHEN length({zip_code}) >= {ZIP_LENGTH} THEN {zip_code}"
        f" WHEN {zip_code} != '' THEN lpad({zip_code}, {ZIP_LENGTH}, '0') END"
    )


def comma_items(text: str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items, preserving order.

    Null input returns an empty array.
    """
    item_pattern = "[^, ](?:[^,]*[^, ])?"
    return expr(
        f"array_distinct(regexp_extract_all(coalesce({text}, ''), '{item_pattern}', 0))"
    )


def words(text: str) -> Column:
    """Tokenize into sorted, distinct, lowercase words after removing non-ASCII characters."""
    ascii_text = rf"lower(regexp_replace(coalesce({text}, ''), r'[^\x00-\x7F]+', ''))"
    return expr(
        rf"sort_array(array_distinct(regexp_extract_all({ascii_text}, r'\w+', 0)))"
    )


def first_word(text: str) -> Column:
    """Return the first token delimited by Unicode whitespace, or an empty string if none."""
    return expr(rf"regexp_extract(coalesce({text}, ''), r'(?U)\S+', 0)")


def industry_keyword(industry: str) -> Column:
    """Extract the keyword from an industry formatted as ``Sector,keyword``; null if missing."""
    return trim_to_null(f"split_part({industry}, ',', 2)")


def printed_id(record: str) -> Column:
    """The id in a printed record such as ``{'id': 7, 'name': 'A'}``; null if there is none."""
    return regexp_extract(expr(record), r"'id':\s*([0-9]+)", 1).try_cast("bigint")


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return f"`{name.replace('`', '``')}`"
