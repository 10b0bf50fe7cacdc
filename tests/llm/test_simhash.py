import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import queries
from leadloom.llm.pigeonring import RingConfig, link_fingerprints
from leadloom.llm.simhash import (
    drop_near_duplicates,
    fingerprinter,
    group_near_duplicates,
)
from tests import plain
from tests.llm import brute, corpus


def signed(value):
    return value - (value >> 63 << 64)


@settings(deadline=None)
@given(st.integers(1, 6), st.data())
def test_near_pairs_pass_chain_filter_and_every_refinement(distance, data):
    ring = RingConfig(distance)
    diff_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
    )
    start = next(
        start
        for start in range(distance + 1)
        if all(
            (diff_bits & mask).bit_count() <= budget
            for mask, budget in ring.chains(start)
        )
    )
    mask = ring.chains(start)[0][0]
    while (~mask % 2**64).bit_count() > distance:
        refined = next(
            refined
            for refined in ring.refinements(start, mask)
            if not diff_bits & refined
        )
        assert refined & mask == mask != refined
        mask = refined


@pytest.mark.parametrize(("distance", "max_bucket"), [(4, 512), (4, 16), (0, 512)])
def test_connected_components_match_all_pairs_comparison(spark, distance, max_bucket):
    rng = random.Random(1)
    fingerprints = {0, 2**63, 2**64 - 1}
    for size in [120, *[4] * 100]:
        center = rng.getrandbits(64)
        for _ in range(size):
            fingerprints.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            )
    fingerprints = list(map(signed, fingerprints))
    df = plain.create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(df, distance, max_bucket).collect()
    assert plain.components(fingerprints, edges) == brute.group_by_hamming_distance(
        fingerprints, distance
    )


def test_edge_case_docs_match_brute_force(odd_docs):
    rows = corpus.collect_and_check_columns(group_near_duplicates(odd_docs))
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert Counter(actual) == Counter(brute.find_near_duplicates(corpus.EDGE_CASE_DOCS))
    assert {(0, 0, 0), (1, 0, 0), (None, 0, 0)} < set(actual)


def test_drops_duplicate_rows_before_single_text_shuffle(odd_docs, steps_after_scan):
    deduped_df = drop_near_duplicates(odd_docs.union(odd_docs).coalesce(2))
    operators = steps_after_scan(deduped_df)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")

    fingerprints = [brute.fingerprint(doc.text) for doc in corpus.EDGE_CASE_DOCS]
    group_by_fp = {
        fp: group
        for group in brute.group_by_hamming_distance(set(fingerprints), 4)
        for fp in group
    }
    expected = {
        (group_by_fp[fp], first_id)
        for _, fp, first_id in brute.find_near_duplicates(corpus.EDGE_CASE_DOCS)
    }
    actual = [
        (group_by_fp[brute.fingerprint(row.text)], row.doc_id)
        for row in corpus.collect_and_check_columns(deduped_df)
    ]
    assert Counter(actual) == Counter(expected)
    assert deduped_df.columns == odd_docs.columns


def test_empty_input(no_docs):
    assert (
        group_near_duplicates(no_docs).select("fingerprint", "component_id").collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = sorted(
        (doc_id, f"{fp:016x}", first_id)
        for doc_id, fp, first_id in brute.find_near_duplicates(sample)
    )
    assert plain.rows(queries.near_copy_groups(spark, sample_dir)) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("aBé  \n", max_size=40), min_size=1),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_fingerprint_is_independent_of_chunk_size(texts, width, chunk_bytes):
    actual = fingerprinter(width, chunk_bytes)(pa.array(texts, pa.large_string()))[
        "fingerprint"
    ]
    assert list(actual) == [signed(brute.fingerprint(text, width)) for text in texts]
