"""Prefilters for the token-set score prune most candidate pairs without false negatives."""

import random

import pytest
from pyspark.sql.functions import col

from leadloom import Tables
from leadloom.functions.score_bounds import (
    build_bit_sketch,
    build_letter_sketch,
    may_reach_threshold,
    score_upper_bound,
)
from leadloom.operators import addresses, titles
from leadloom.operators.columns import score_pairs
from tests import plain
from tests.odd_tables import JOB_TITLES


def generate_random_texts(seed, n_texts):
    """Generate random strings from a small alphabet so many pairs score near any threshold."""
    rng = random.Random(seed)
    generated = (
        "".join(rng.choices("aaabbcC1_  -é", k=rng.randint(0, 18)))
        for _ in range(n_texts)
    )
    return sorted(
        {*generated, *(title for title in JOB_TITLES if title and "," not in title)}
    )


def test_score_never_exceeds_upper_bound(spark):
    texts = [None, "a" * 300, *generate_random_texts(1, 150)]
    pairs = plain.create_df(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    sketched = pairs.withColumns(
        {"x": build_letter_sketch("a"), "y": build_letter_sketch("b")}
    )
    rows = (
        score_pairs(sketched, "a", "b")
        .select("score", score_upper_bound("x", "y"))
        .collect()
    )
    assert all(score <= upper_bound <= 100 for score, upper_bound in rows)
    assert sum(upper_bound >= 75 for _, upper_bound in rows) < len(rows) / 4


@pytest.mark.parametrize("threshold", [0, 60, 90, 100])
def test_bit_sketch_has_no_false_negatives(spark, threshold):
    texts = plain.create_df(
        spark, zip([None, "a" * 300, *generate_random_texts(4, 250)]), "text string"
    )
    sketched = texts.withColumn("bits", build_bit_sketch("text", threshold))
    pairs = score_pairs(
        sketched.toDF("a", "x").crossJoin(sketched.toDF("b", "y")), "a", "b"
    )
    rows = (
        pairs.select("score", may_reach_threshold("x", "y", threshold))
        .distinct()
        .collect()
    )
    assert {is_candidate for score, is_candidate in rows if score >= threshold} == {
        True
    }


@pytest.mark.parametrize("threshold", [0, 67, 68, 75, 90, 100])
def test_title_index_matches_brute_force_scoring(spark, threshold):
    contacts = plain.create_df(
        spark, zip([None, *generate_random_texts(2, 600)]), "job_title string"
    )
    targets = plain.create_df(
        spark,
        enumerate(generate_random_texts(3, 100)),
        "target_id bigint, titles string",
    )
    expected = titles.score_all_titles(contacts, targets).where(
        col("score") >= threshold
    )
    assert plain.rows(
        titles.find_similar_titles(contacts, targets, threshold)
    ) == plain.rows(expected)


def test_candidate_generation_prunes_most_title_pairs(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    n_candidates = titles.find_title_candidates(
        tables.contacts, tables.targets, 75
    ).count()
    assert (
        n_candidates
        < titles.score_all_titles(tables.contacts, tables.targets).count() / 3
    )


@pytest.mark.parametrize("tile_size", [8, 64])
def test_dense_address_block_is_pruned_without_losing_matches(
    spark, monkeypatch, tile_size
):
    streets = "Oak Washington Lincoln Maple Jefferson Park Riverside Highland Mill Sycamore".split()
    suffixes = ("St", "Avenue", "Rd.")
    address_lines = [
        f"{n} {name} {suffix}"
        for n in (1, 20)
        for name in streets
        for suffix in suffixes
    ]
    addresses_df = plain.create_df(
        spark, [("02134", a) for a in address_lines], "zip string, address string"
    )
    scored_pair_counts = []

    def count_and_score(pairs, *columns):
        scored_pair_counts.append(pairs.count())
        return score_pairs(pairs, *columns)

    monkeypatch.setattr(addresses, "score_pairs", count_and_score)
    matches = addresses.AddressIndex(addresses_df, tile_size=tile_size).matches(
        addresses_df, 75
    )
    expected = sorted(
        (a, b)
        for a in address_lines
        for b in address_lines
        if plain.addresses_match(a, b)
    )
    assert plain.rows(matches, "address", "known_address") == expected
    assert sum(scored_pair_counts) < 2 * 30 * 30 / 5
