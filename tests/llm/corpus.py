"""A small corpus of edge-case documents. All texts, including garbled ones, are synthetic."""

import random
from collections import Counter
from typing import NamedTuple

from pyspark.sql.functions import lit

from tests import plain

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' output or intermediate columns, plus some edge cases.
COLLIDING_COLUMNS = (
    "document",
    "working_0",
    "WORKING_1",
    "size",
    "Shard",
    "slot",
    "group",
    "member",
    "slice",
    "queue",
    "target",
    "offset",
    "words",
    "n_words",
    "kept",
    "script",
    "hits",
    "term",
    "block",
    "fingerprint",
    "n_removed",
    "start",
    "grade",
    "host",
    "rule",
    "carried_1",
)
PASSTHROUGH_COLUMN = "a.b c"


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, n_words: int, words_per_line: int = 9) -> str:
    """Generate lines of random synthetic words from a seed."""
    rng = random.Random(seed)
    syllables = "an ber cor de el fi gra ho in lu ma nor op ri sta ten ver wi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_words(text: str, interval: int) -> str:
    """Replace every ``interval``-th space-separated word with a placeholder."""
    words = enumerate(text.split(" "), 1)
    return " ".join(
        word if position % interval else f"edit{position}" for position, word in words
    )


SHARED = generate_text(1, 63)
LONG = generate_text(2, 30_000)
EDGE_CASE_TEXT = (
    "Ünï İß\u00a0nbsp \u2028 ▁ a▁ b 😀😀 漢字 \x00nul <s> <|endoftext|> #*$%&|<>"
)
SOURCES = ("web", "web", "Books", "é")

EDGE_CASE_DOCS = [
    *(
        Doc(n, generate_text(n, 40 + 7 * n), source=SOURCES[n % 4])
        for n in range(20, 60)
    ),
    *(
        Doc(n, f"{generate_text(n, 18)}\n{SHARED}\n{generate_text(-n - 500, n - 60)}")
        for n in range(60, 70)
    ),
    *(Doc(n, generate_text(21, 187)) for n in range(70, 100)),
    Doc(-5, f"{generate_text(3, 30)}\n{SHARED}"),
    Doc(0, None, None, None),
    Doc(1, "", source="blank"),
    Doc(2, " \t\n\r\x0b\x0c ", source="blank"),
    Doc(3, "one"),
    Doc(4, "One TWO three", None, None),
    Doc(5, "one two  three "),
    Doc(6, LONG),
    Doc(7, replace_words(LONG, 900), source="Books"),
    Doc(8, "x" * 200_000),
    Doc(9, "la " * 3_000),
    Doc(10, "la la\n" * 40),
    Doc(11, SHARED.replace("\n", " \r\n\r\n"), "de"),
    Doc(12, SHARED.upper(), source=None),
    Doc(13, f"{EDGE_CASE_TEXT} {generate_text(4, 20)}"),
    Doc(14, generate_text(5, 80)),
    Doc(14, generate_text(5, 80)),
    Doc(15, f"{generate_text(6, 45)}\nfirst"),
    Doc(15, f"second\n{generate_text(6, 45)}"),
    Doc(None, f"{SHARED}\n{generate_text(7, 20)}", source=None),
    Doc(None, generate_text(8, 50)),
    Doc(None, None),
    Doc(2**62, replace_words(generate_text(30, 250), 40)),
]


def create_docs_df(spark, docs):
    """Create a DataFrame from ``Doc`` tuples."""
    return plain.create_df(spark, docs, SCHEMA)


def with_extra_columns(df):
    """Add constant columns for testing name collisions and column passthrough."""
    return df.withColumns(
        {name: lit("extra") for name in (*COLLIDING_COLUMNS, PASSTHROUGH_COLUMN)}
    )


def collect_and_check_columns(result_df):
    """Collect a result computed from :func:`with_extra_columns` input.

    Assert that column names are unique, ignoring case, and the passthrough column is unchanged.
    """
    assert max(Counter(name.lower() for name in result_df.columns).values()) == 1
    rows = result_df.collect()
    assert {row[PASSTHROUGH_COLUMN] for row in rows} <= {"extra"}
    return rows


def to_multiset(rows, *columns):
    """Return the given columns of collected rows as a multiset for order-independent comparison."""
    return Counter(tuple(row[column] for column in columns) for row in rows)
