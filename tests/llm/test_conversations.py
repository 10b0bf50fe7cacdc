"""Tests for conversation repair. All chat turns are synthetic."""

import random
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql.functions import lit

from leadloom import InputError
from leadloom.llm.conversations import repair_conversations, summarize_repairs
from leadloom.llm.derivation import EditCosts, find_shape_repairs
from tests import plain
from tests.llm import brute, corpus

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

ROLES = (
    ["user"] * 5
    + ["assistant"] * 5
    + ["system", "system", "admin", "User", "tool", "", None]
)
TEXTS = [
    None,
    "",
    " \t\r\n",
    "Yes.",
    "Yes.",
    "Why?\n",
    " ",
    "Go! ",
    corpus.EDGE_CASE_TEXT,
]


def generate_conversation(seed, n_rows):
    rng = random.Random(seed)

    def random_text(n):
        return rng.choice(
            [f"Line {n}.", f"Line {n}!", f"Cut off {n}", rng.choice(TEXTS)]
        )

    turns = [rng.choice([n, n, n, n, 2 * n, n // 2, None]) for n in range(n_rows)]
    return [(turn, rng.choice(ROLES), random_text(n)) for n, turn in enumerate(turns)]


CONVERSATIONS = {
    **{n: generate_conversation(n, 1 + n % 14) for n in range(400)},
    None: generate_conversation(-1, 9),
    400: [(3, "user", "Again.")] * 40,
    401: [(None, "user", corpus.LONG + "."), (None, "user", corpus.LONG + "?")],
    402: generate_conversation(402, 90),
}


def create_conversations_df(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    random.Random(1).shuffle(rows)
    return plain.create_df(spark, rows, TURN_SCHEMA)


@pytest.mark.parametrize(
    ("costs", "piece_rows"),
    [
        (EditCosts(), 1024),
        (EditCosts(), 4),
        (EditCosts(2, 9, 1, 0), 3),
        (EditCosts(0, 1, 1, 1), 1),
    ],
)
def test_edge_cases_match_brute_force_for_any_chunk_size(spark, costs, piece_rows):
    colliding_columns = {
        name: lit(1) for name in ("piece", "seen", "rows", "cost", "conversation")
    }
    turns = corpus.with_extra_columns(
        create_conversations_df(spark, CONVERSATIONS)
    ).withColumns(colliding_columns)
    report = summarize_repairs(repair_conversations(turns, costs, piece_rows))
    expected = [
        (n, *brute.compute_repair_report(rows, astuple(costs)))
        for n, rows in CONVERSATIONS.items()
    ]
    assert Counter(map(tuple, report.collect())) == Counter(expected)


def test_tree_aggregation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("leadloom.llm.conversations.RUN_PIECES", 5)
    report = summarize_repairs(
        repair_conversations(
            create_conversations_df(spark, CONVERSATIONS), piece_rows=2
        )
    )
    expected = [
        (n, *brute.compute_repair_report(rows)) for n, rows in CONVERSATIONS.items()
    ]
    assert Counter(map(tuple, report.collect())) == Counter(expected)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi there."),
        (3, "assistant", " "),
        (6, "user", "And then?"),
    ]
    (chunk,) = repair_conversations(create_conversations_df(spark, {7: rows})).collect()
    assert chunk[4:] == (2, 1, 1, 0, 2, 14, "KKDIKDR")
    assert chunk.turns == [
        ("system", "Be brief.", 0),
        ("user", "Hello?", 1),
        ("assistant", "", None),
        ("user", "Hi there.", 2),
        ("assistant", "And then?", 6),
    ]


def test_shape_repairs_are_ordered_by_weight():
    weights = [repair[:2] for repair in find_shape_repairs("sUu-xaAu", EditCosts())]
    assert len(weights) > 8 and weights == sorted(weights)


def test_large_conversation_chunks_stay_within_row_limit(spark):
    role_expr = "if(id % 2 = 0 OR id = 20001, 'user', 'assistant') AS role"
    turns = spark.range(30_000).selectExpr(
        "1L conv_id", "id turn", role_expr, "id || '.' text"
    )
    chunks = repair_conversations(turns, piece_rows=500)
    assert max(plain.column(chunks.selectExpr("size(turns) AS n"), "n")) <= 500
    audit = "K" * 20_001 + "R" + "K" * 9_998
    assert plain.rows(summarize_repairs(chunks), "illegal", "cost", "audit") == [
        (2, 3, audit)
    ]


def test_empty_input_missing_conversations_and_invalid_costs(spark):
    chunks = repair_conversations(create_conversations_df(spark, {}))
    assert chunks.collect() == summarize_repairs(chunks).collect() == []
    expected_ids = plain.create_df(spark, [(5,), (5,), (None,)], "conv_id bigint")
    empty_report = brute.compute_repair_report([])
    assert plain.rows(summarize_repairs(chunks, expected_ids)) == [
        (5, *empty_report),
        (None, *empty_report),
    ]
    with pytest.raises(InputError):
        EditCosts(insert=0)
