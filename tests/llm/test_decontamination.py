import hashlib
import random
from collections import Counter

import pytest

from leadloom.llm import queries
from leadloom.llm.decontamination import (
    find_contamination,
    build_inverted_index,
    match_windows,
    find_candidate_starts,
)
from tests import plain
from tests.llm import brute, corpus
from tests.llm.corpus import Doc

ITEM_SCHEMA = "item_id bigint, text string"

ITEMS = [
    (1, corpus.SHARED.title().replace(" ", ", ")),
    (1, corpus.SHARED.title().replace(" ", ", ")),
    (10, " ".join(corpus.SHARED.split()[5:19])),
    (2, " ".join(corpus.LONG.split()[995:1030])),
    (3, "two three"),
    (4, "la " * 20),
    (5, "ünï"),
    (6, "漢字"),
    (7, "?!"),
    (8, None),
    (9, " ".join(corpus.generate_text(20, 12).split() + ["missing"])),
    (None, corpus.generate_text(8, 13)),
]


def test_edge_cases_match_brute_force(spark, odd_docs):
    benchmark = corpus.with_extra_columns(plain.create_df(spark, ITEMS, ITEM_SCHEMA))
    rows = corpus.collect_and_check_columns(find_contamination(odd_docs, benchmark))
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]
    assert Counter(actual) == Counter(
        brute.compute_contamination(corpus.EDGE_CASE_DOCS, ITEMS)
    )
    assert [row.hits for row in rows if row.doc_id == 6] == [[(995, 1030)]]


def test_threshold_is_five_percent_and_edited_quote_is_near_match(spark):
    quote = "b c d e f g h i j k l m n"
    texts = [quote + " z" * 247, quote + " z" * 248, quote.replace("h", "h z")]
    docs = [Doc(*doc) for doc in enumerate(texts, 1)]
    result_df = find_contamination(
        corpus.create_docs_df(spark, docs),
        plain.create_df(spark, [(7, quote)], ITEM_SCHEMA),
    )
    assert plain.rows(
        result_df, "doc_id", "contaminated", "item_ids", "near_item_ids"
    ) == [
        (1, True, [7], []),
        (2, False, [7], []),
        (3, False, [], [7]),
    ]


def test_full_index_finds_exact_and_ordered_proximity_matches(spark):
    texts = [
        "rare b c",
        "z " * 63 + "rare z b c",
        "rare c b",
        "rare z z b c",
        "b c b c",
    ]
    postings = build_inverted_index(
        corpus.create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)])
    )
    matches = match_windows(
        postings, plain.create_df(spark, [(7, "rare b c")], ITEM_SCHEMA), slop=1
    )
    actual = plain.rows(matches, "document.id", "start", "end", "exact")
    assert actual == [(0, 0, 3, True), (1, 63, 67, False)]


@pytest.mark.parametrize(
    ("width", "slop", "n_terms"), [(6, 2, 4), (13, 2, 300), (61, 3, 50)]
)
def test_proximity_search_matches_brute_force(spark, width, slop, n_terms):
    rng = random.Random(width)

    def random_terms(n):
        return [f"t{rng.randrange(n_terms)}" for _ in range(n)]

    items = list(
        enumerate(random_terms(n) for n in (1, 2, 3, 5, width, width + 4, width + 9))
    )
    texts = []
    for _ in range(60):
        quote = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, slop + 1)):
            quote.insert(
                rng.randint(0, len(quote)), rng.choice(["other", *random_terms(1)])
            )
        texts.append(
            random_terms(rng.randint(0, 130)) + quote + random_terms(rng.randint(0, 3))
        )

    docs = corpus.create_docs_df(
        spark, [Doc(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    benchmark = plain.create_df(
        spark, [(n, " ".join(item)) for n, item in items], ITEM_SCHEMA
    )
    matches = match_windows(build_inverted_index(docs), benchmark, width, slop)
    expected = {
        (doc_id, item_id, start, end, end - start == len(window))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for window in brute.sliding_windows(item, min(width, len(item)))
        for start, end in brute.find_occurrences(window, text, slop)
    }
    assert (
        set(plain.rows(matches, "document.id", "item_id", "start", "end", "exact"))
        == expected
    )
    assert {exact for *_, exact in expected} == {True, False}


def test_low_cardinality_terms_do_not_cause_join_explosion(spark):
    rng = random.Random(1)
    docs = [Doc(n, " ".join(rng.choices("0123456789", k=500))) for n in range(200)]
    postings = build_inverted_index(corpus.create_docs_df(spark, docs))
    windows = [(n, 13, rng.choices("0123456789", k=13)) for n in range(4_800)]
    phrases = plain.create_df(
        spark, windows, "phrase bigint, length int, terms array<string>"
    )
    assert (
        plain.get_max_plan_rows(find_candidate_starts(postings, phrases, 13, 2))
        < 1.3 * postings.count()
    )
    benchmark = phrases.selectExpr(
        "phrase AS item_id", "array_join(terms, ' ') AS text"
    )
    assert (
        plain.get_max_plan_rows(match_windows(postings, benchmark, slop=2))
        <= 3 * postings.count()
    )


def test_empty_tables(spark, no_docs):
    assert (
        find_contamination(
            no_docs, plain.create_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        corpus.create_docs_df(spark, [Doc(1, "a b")]),
        plain.create_df(spark, [], ITEM_SCHEMA),
    )
    assert plain.rows(result_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample, sample_items):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = sorted(
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), contaminated)
        for doc_id, n_words, n_hit, ids, contaminated in brute.compute_contamination(
            sample, sample_items
        )
    )
    result_df = queries.benchmark_contamination(spark, sample_dir).drop("n_near_items")
    assert plain.rows(result_df) == expected
    assert any(row[-1] for row in expected)
