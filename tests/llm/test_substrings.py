import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from leadloom.llm import queries, queries_sql
from leadloom.llm.sieve import find_shared_passages
from leadloom.llm.substrings import remove_repeated_passages
from leadloom.llm.suffix_trees import find_maximal_repeats
from tests import plain
from tests.llm import brute, corpus
from tests.llm.corpus import Doc


def test_edge_case_docs_match_brute_force(odd_docs):
    rows = corpus.collect_and_check_columns(remove_repeated_passages(odd_docs))
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(brute.words(r.text))) for r in rows
    ]
    assert Counter(actual) == Counter(
        brute.remove_duplicate_passages(corpus.EDGE_CASE_DOCS)
    )
    unchanged = {(row.doc_id, row.text) for row in rows if not row.n_removed}
    assert {(0, None), (1, "")} < unchanged < {doc[:2] for doc in corpus.EDGE_CASE_DOCS}


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e", " x\ta  b c\nd y\n\nc d e ", "d y c z", "a b c d e"]
    deduped_df = remove_repeated_passages(
        corpus.create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)]), 3
    )
    assert plain.rows(deduped_df, "doc_id", "text", "removed_words") == [
        (0, "a b c d e", []),
        (1, " x\ty\n\n", [(1, 5), (6, 9)]),
        (2, "z", [(0, 3)]),
        (3, "", [(0, 5)]),
    ]


def test_repeats_from_different_sources_are_reported_separately(spark):
    texts = ["a b c d", "c d e f g", "a b c", "x a b c d e f g a b c"]
    deduped_df = remove_repeated_passages(
        corpus.create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)]), 3
    )
    actual = plain.rows(deduped_df.where("doc_id = 3"), "repeats", "removed_words")
    assert actual == [([(1, 5), (3, 8), (8, 11)], [(1, 11)])]


@pytest.mark.parametrize("group_words", [150, 3_000, 100_000])
def test_suffix_trees_find_maximal_repeats_for_any_prefix_length(spark, group_words):
    rng = random.Random(1)
    texts = [rng.choices(["a", "b", "a\x01"], [6, 2, 1], k=5 + n) for n in range(90)]
    texts += [
        corpus.replace_words(corpus.generate_text(1, 300, 300), interval).split()
        for interval in range(40, 70)
    ]
    texts += [["la"] * rng.randint(5, 200) for _ in range(10)]
    rng.shuffle(texts)
    expected = [
        (n, *span)
        for n, words in enumerate(texts)
        for span in brute.maximal_repeats(words, texts[: n - n % 2], 5)
    ]
    rows = [(n, n // 2, " ".join(words)) for n, words in enumerate(texts)]
    passages_df = plain.create_df(
        spark, rows, "passage_id bigint, first_id bigint, passage string"
    )
    assert plain.rows(find_maximal_repeats(passages_df, 5, group_words)) == expected


def test_high_frequency_ngram_is_kept_only_in_first_passage(spark):
    passage_expr = "'a b c ' || id AS passage"
    passages_df = spark.range(20_000).selectExpr(
        "id AS passage_id", "id AS first_id", passage_expr
    )
    repeats_df = find_maximal_repeats(passages_df, 3, group_words=10_000)
    assert plain.rows(repeats_df) == [(n, 0, 3) for n in range(1, 20_000)]


def test_single_word_run_yields_one_maximal_repeat(spark):
    passage_expr = "trim(repeat('la ', 150000 - id)) AS passage"
    passages_df = spark.range(2).selectExpr(
        "id AS passage_id", "id AS first_id", passage_expr
    )
    assert plain.rows(find_maximal_repeats(passages_df, 13, group_words=10_000)) == [
        (1, 0, 149_999)
    ]


def test_skewed_single_word_runs_are_not_replicated_per_suffix(spark, monkeypatch):
    # Synthetic junk text: runs of a single word, each with a unique first and last word.
    texts = [f"a{n} {'la ' * (600 + n)}z{n}" for n in range(12)]
    rows = [(n, n, text) for n, text in enumerate(texts)]
    passages_df = plain.create_df(
        spark, rows, "passage_id bigint, first_id bigint, passage string"
    )
    original_map_in_arrow = type(passages_df).mapInArrow

    def map_with_size_check(df, *args):
        row_length = sum(length(name) for name, dtype in df.dtypes if dtype == "string")
        assert df.agg(F.sum(row_length)).first()[0] <= sum(map(len, texts))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(passages_df), "mapInArrow", map_with_size_check)
    expected = [(n, start, start + 599 + n) for n in range(1, 12) for start in (1, 2)]
    assert (
        plain.rows(find_maximal_repeats(passages_df, 13, group_words=1_000)) == expected
    )


def test_prefilter_returns_only_shared_passages(spark):
    shared_text = corpus.SHARED.replace("\n", " ")
    docs = [
        Doc(n, f"{corpus.generate_text(n + 9, n)} a{n} {shared_text} z{n}")
        for n in range(30)
    ]
    passages_df = find_shared_passages(
        corpus.create_docs_df(spark, docs), 13, block_bytes=1_000
    )
    expected = [(n, n + 1, shared_text) for n in range(30)]
    assert plain.rows(passages_df, "document.id", "start", "passage") == expected


def test_empty_input_and_input_without_repeats(spark, no_docs):
    assert remove_repeated_passages(no_docs).select("text", "n_removed").collect() == []
    deduped_df = remove_repeated_passages(
        corpus.create_docs_df(spark, [Doc(1, None), Doc(2, "a b")])
    )
    assert plain.rows(deduped_df, "text", "n_words", "n_removed") == [
        ("a b", 2, 0),
        (None, 0, 0),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = brute.run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP)
    assert plain.bag(queries.substring_dedup(spark, sample_dir).toArrow()) == plain.bag(
        expected
    )
