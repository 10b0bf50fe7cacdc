import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.functions.similarity import score_batch
from leadloom.operators.columns import score_pairs
from tests import plain

EXAMPLES = [
    ("Manager, Plant", "Plant Manager", 100),
    ("Manager", "Facilities Manager", 100),
    ("Facilities Mgr", "Facilities Manager", 88),
    ("Sr. Facility Manager", "Facilities Manager", 86),
    ("facilities manager", "general mgr facilities", 75),
    ("Plant Manager", "Facilities Manager", 70),
    ("Software Engineer", "Facilities Manager", 29),
    ("100 Main St", "100 Oak St", 76),
    ("Société", "socit", 100),
    ("---", "Manager", 0),
    ("", "", 0),
    (None, "Manager", 0),
]

texts = st.none() | st.text("abcAB_1 ,-é\t K", max_size=90) | st.text(max_size=20)


def scores(pairs):
    left, right = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    return score_batch(left, right).to_pylist()


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_known_scores_in_spark(spark, session_settings, large_types):
    session_settings({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    pairs = plain.create_df(spark, EXAMPLES, "a string, b string, expected int")
    assert score_pairs(pairs, "a", "b").where("NOT score <=> expected").collect() == []


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts), max_size=8))
def test_scores_are_symmetric_and_match_reference_implementation(pairs):
    expected = [plain.score(left, right) for left, right in pairs]
    assert scores(pairs) == expected
    assert scores([(right, left) for left, right in pairs]) == expected


@pytest.mark.parametrize("length", [63, 64, 65, 128, 129, 700])
def test_scores_across_64_bit_word_boundaries(length):
    rng = random.Random(length)
    pairs = [
        tuple("".join(rng.choices("abc", k=length)) for _ in "lr") for _ in range(3)
    ]
    assert scores(pairs) == [plain.score(*pair) for pair in pairs]


def test_long_strings_are_not_truncated():
    assert scores([("a" * 10_000 + "b" * 10_000, "a" * 10_000 + "c" * 10_000)]) == [50]


def test_scores_round_half_to_even():
    assert scores([("abcdefgh", "abcdexyz"), ("abcdefgh", "abcdefgx")]) == [62, 88]


def test_carry_bits_do_not_leak_between_rows_in_mixed_length_batch():
    rng = random.Random(1)

    def random_text():
        return "".join(
            rng.choices("ab", [9, 1], k=rng.choice([0, 1, 40, 64, 65, 128, 200]))
        )

    pairs = [(random_text(), random_text()) for _ in range(150)]
    assert scores(pairs) == [plain.score(*pair) for pair in pairs]
