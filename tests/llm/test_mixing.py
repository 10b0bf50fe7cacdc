from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from leadloom.llm import queries
from leadloom.llm.documents import document_key
from leadloom.llm.mixing import explode_sampled_documents, mix_sources
from tests import plain
from tests.llm import brute, corpus
from tests.llm.corpus import Doc


def check_production_mix(rows, docs):
    assert corpus.to_multiset(rows, "doc_id", "size") == Counter(
        (doc.doc_id, len(brute.words(doc.text))) for doc in docs
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    budget = 1.5 * sizes.total()
    max_doc_size = max(row.size for row in rows)
    targets = brute.targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), budget, 2
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert budget - max_doc_size < sampled_sizes.total() <= budget
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size for source in sizes
    )


def test_edge_cases_meet_source_targets(odd_docs):
    check_production_mix(
        corpus.collect_and_check_columns(queries.production_mix(odd_docs)),
        corpus.EDGE_CASE_DOCS,
    )


def test_query_meets_source_targets(spark, sample_dir, sample):
    check_production_mix(queries.source_mix(spark, sample_dir).collect(), sample)


def test_every_prefix_matches_weights_regardless_of_partitioning(spark):
    sources = ["a", "b", "zero", "unlisted"]
    docs = corpus.create_docs_df(
        spark, [Doc(n, "w " * 10, source=sources[n % 4]) for n in range(400)]
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("zero", 0.0),
        ("absent", 9.0),
        (None, None),
    ]
    weights = plain.create_df(spark, weights, "source string, weight double")

    def collect_mix(df):
        mixed_df = explode_sampled_documents(mix_sources(df, weights, 0.5, 2))
        return plain.rows(mixed_df, "offset", "source", "doc_id")

    sampled = collect_mix(docs)
    assert [offset for offset, _, _ in sampled] == list(range(0, 2_000, 10))
    running_a_counts = accumulate(source == "a" for _, source, _ in sampled)
    assert all(
        abs(n - 0.75 * length) <= 1 for length, n in enumerate(running_a_counts, 1)
    )
    first_epoch = [doc_id for _, source, doc_id in sampled if source == "a"][:100]
    assert first_epoch != sorted(first_epoch) == list(range(0, 400, 4))
    assert collect_mix(docs.repartition(7)) == sampled


def test_schedule_matches_reference_weighted_fair_queueing(spark, sample):
    docs = corpus.create_docs_df(spark, sample)
    epoch_hashes = array(
        *(xxhash64(lit(0), lit(n), document_key("source")) for n in (0, 1))
    )
    rows = (
        queries.production_mix(docs.withColumn("lots", epoch_hashes))
        .drop("text")
        .collect()
    )

    cumulative_sizes, finish_times = Counter(), []
    for _, _, row in sorted(
        (*sort_key, row) for row in rows if row.size for sort_key in enumerate(row.lots)
    ):
        cumulative_sizes[row.source] += row.size
        finish_times.append(
            (
                cumulative_sizes[row.source] / row.target,
                row.source,
                row.doc_id,
                row.size,
            )
        )
    offset, budget, expected = 0, 1.5 * sum(row.size for row in rows), []
    for _, _, doc_id, size in sorted(finish_times):
        if offset + size > budget:
            break
        expected.append((offset, doc_id))
        offset += size
    assert (
        sorted((offset, row.doc_id) for row in rows for offset in row.offsets)
        == expected
    )


def test_empty_input(no_docs):
    assert (
        queries.production_mix(no_docs).select("target", "taken", "offsets").collect()
        == []
    )
