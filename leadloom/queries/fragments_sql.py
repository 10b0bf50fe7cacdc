"""Shared DuckDB SQL fragments for the normalization and scoring rules."""

# Unicode whitespace characters.
_WHITE_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

MEETS_CONTACT_CRITERIA = """(department = 'Operations' AND country = 'US' AND accuracy_score >= 85
    AND management_level IN ('manager', 'director', 'VP Level Exec'))"""

IS_REACHABLE = "coalesce(has_email OR has_mobile_phone, false)"

DISTINCT_CONTACTS = "SELECT DISTINCT * FROM contacts"

DISTINCT_SIGNALS = "SELECT DISTINCT * FROM intent_signals"


def clean_zip(raw_zip: str) -> str:
    """Return SQL that trims a ZIP, strips a trailing ``.0`` and zero-pads it to five characters."""
    stripped = rf"nullif(regexp_replace(trim({raw_zip}, ' '), '\.0$', ''), '')"
    return f"(repeat('0', greatest(5 - length({stripped}), 0)) || {stripped})"


def match_key(text: str) -> str:
    """Return SQL that trims and lowercases a string, yielding null if it is blank."""
    return f"nullif(lower(trim({text}, ' ')), '')"


def comma_items(text: str) -> str:
    """Return SQL that splits a comma-separated string into distinct, trimmed, non-empty items."""
    parts = f"string_split(coalesce({text}, ''), ',')"
    return (
        f"list_distinct([trim(item, ' ') FOR item IN {parts} IF trim(item, ' ') != ''])"
    )


def digits(text: str) -> str:
    """Return SQL that extracts the digits of a string, yielding null if there are none."""
    return f"nullif(regexp_replace({text}, '[^0-9]', '', 'g'), '')"


def first_word(text: str) -> str:
    """Return SQL that extracts the first word of an address, yielding null if there is none."""
    return f"nullif(regexp_extract({text}, '[^{_WHITE_SPACE}]+'), '')"


def miles(a: str, b: str) -> str:
    """Return SQL for the haversine distance in miles between two rows with ``lat`` and ``lon``."""
    return f"""(2 * 3958.8 * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def with_token_set_score(pairs_sql: str, left_col: str, right_col: str) -> str:
    """Return SQL that adds the token-set similarity ``score`` of two columns to ``pairs_sql``.

    DuckDB has no longest common subsequence (LCS) function, so it is derived from the Levenshtein
    distance. With enough padding around each character of y, every unmatched character of x can
    replace a padding character at no extra cost, so distance = padded length - LCS length.
    """

    def tokenize(text: str) -> str:
        normalized = (
            rf"lower(regexp_replace(coalesce({text}, ''), '[^\x00-\x7F]', '', 'g'))"
        )
        return (
            f"list_sort(list_distinct(regexp_extract_all({normalized}, '[a-z0-9_]+')))"
        )

    def join_tokens(tokens: str, predicate: str) -> str:
        return f"coalesce(array_to_string([word FOR word IN {tokens} IF {predicate}], ' '), '')"

    return f"""
WITH split AS (SELECT pair, {tokenize(left_col)} AS a, {tokenize(right_col)} AS b FROM ({pairs_sql}) pair),
parts AS (
    SELECT pair, len(a) = 0 OR len(b) = 0 AS is_void,
           {join_tokens("a", "list_contains(b, word)")} AS shared,
           {join_tokens("a", "NOT list_contains(b, word)")} AS x,
           {join_tokens("b", "NOT list_contains(a, word)")} AS y
    FROM split),
padded AS (
    SELECT *, length(shared) AS n_shared, length(trim(shared || ' ' || x)) AS n_x,
           length(trim(shared || ' ' || y)) AS n_y,
           repeat('#', length(x)) AS filler,
           filler || regexp_replace(y, '(.)', '\\1' || filler, 'g') AS w
    FROM parts)
SELECT pair.*, CASE WHEN is_void THEN 0 WHEN x = '' OR y = '' THEN 100 ELSE round_even(greatest(
           200 * n_shared / (n_shared + least(n_x, n_y)),
           200 * (n_x - length(x) + length(w) - levenshtein(x, w)) / (n_x + n_y)), 0)
       END::INTEGER AS score
FROM padded"""
