from collections import Counter

from leadloom.llm import queries, queries_sql
from leadloom.llm.documents import document_key
from leadloom.llm.lines import remove_repeated_lines
from tests import plain
from tests.llm import brute, corpus
from tests.llm.corpus import Doc


def test_edge_cases_match_brute_force(odd_docs):
    rows = corpus.collect_and_check_columns(
        remove_repeated_lines(odd_docs.withColumn("extra", odd_docs.text))
    )
    # Two documents share doc_id 15 and five lines. The one with the smaller key keeps the lines.
    tied_docs = plain.rows(odd_docs.where("doc_id = 15"), document_key(), "text")
    assert [
        row.n_removed for _, text in tied_docs for row in rows if row.extra == text
    ] == [0, 5]
    other_rows = [row for row in rows if row.doc_id != 15]
    expected = Counter(
        row
        for row in brute.remove_duplicate_lines(corpus.EDGE_CASE_DOCS)
        if row[0] != 15
    )
    assert (
        corpus.to_multiset(other_rows, "doc_id", "n_lines", "n_removed", "text")
        == expected
    )


def test_merges_overlapping_windows_and_keeps_two_line_repeats(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\r\n\nb\nc\nd\n\ny",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr",
    ]
    deduped_df = remove_repeated_lines(
        corpus.create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)])
    )
    assert plain.rows(deduped_df, "doc_id", "text", "removed_lines") == [
        (0, texts[0], []),
        (1, "x\n\ny", [(1, 6)]),
        (2, texts[2], []),
        (3, "p\nq\nr", [(3, 6)]),
    ]


def test_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).select("text", "n_removed").collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = brute.run_sql(sample_dir, queries_sql.LINE_DEDUP)
    assert plain.bag(queries.line_dedup(spark, sample_dir).toArrow()) == plain.bag(
        expected
    )
