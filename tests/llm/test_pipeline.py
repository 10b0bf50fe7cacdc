from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from leadloom.llm.mixing import explode_sampled_documents
from leadloom.llm.queries import production_mix, read_table
from leadloom.sources.scratch import materialize
from tests import plain
from tests.llm import brute, corpus
from tests.llm.corpus import Doc


def test_each_stage_produces_expected_output_with_edge_cases(
    spark, sample_dir, sample, sample_items
):
    input_docs = [
        *corpus.EDGE_CASE_DOCS,
        *(doc._replace(doc_id=doc.doc_id + 1_000) for doc in sample),
    ]
    docs = corpus.with_extra_columns(corpus.create_docs_df(spark, input_docs))
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        rows = docs.collect()
        assert docs.columns == columns
        assert {value for row in rows for value in row[4:]} == {"extra"}
        stage_outputs.append([Doc(*row[:4]) for row in rows])
    filtered, deduped, decontaminated, mixed = stage_outputs

    base_filtered = [
        doc for doc in input_docs if not brute.compute_base_counts(doc.text)[-1]
    ]
    assert Counter(filtered) < Counter(base_filtered) and len(filtered) > 0.85 * len(
        base_filtered
    )
    canonical_ids = {
        canonical_id for _, _, canonical_id in brute.find_near_duplicates(filtered)
    }
    assert {doc.doc_id for doc in deduped} == canonical_ids and len(
        set(deduped)
    ) == len(deduped) < len(filtered)
    contamination = zip(
        deduped, brute.compute_contamination(deduped, sample_items), strict=True
    )
    assert Counter(decontaminated) == Counter(
        doc for doc, result in contamination if not result[-1]
    )
    assert len(decontaminated) < len(deduped)
    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}

    sharded = corpus.collect_and_check_columns(
        corpus_pipeline.shard(spark, docs, sample_dir)
    )
    assert corpus.to_multiset(sharded, *Doc._fields) == Counter(mixed)
    assert len(corpus.to_multiset(sharded, "shard", "slot")) == len(mixed)
    assert len(corpus.to_multiset(sharded, "text", "shard")) == len(set(mixed))


def test_decontaminate_stage_keeps_null_texts_and_duplicate_rows(
    spark, odd_docs, tmp_path
):
    items = [(1, corpus.SHARED), (2, None), (None, "")]
    benchmark = plain.create_df(spark, items, "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus.collect_and_check_columns(
        corpus_pipeline.decontaminate(spark, odd_docs, str(tmp_path))
    )
    contamination = zip(
        corpus.EDGE_CASE_DOCS,
        brute.compute_contamination(corpus.EDGE_CASE_DOCS, items),
        strict=True,
    )
    assert corpus.to_multiset(rows, *Doc._fields) == Counter(
        doc for doc, result in contamination if not result[-1]
    )


def test_mix_stage_skips_blank_texts_and_samples_duplicates_together(spark, odd_docs):
    rows = corpus.collect_and_check_columns(
        corpus_pipeline.mix(spark, odd_docs.union(odd_docs), "")
    )
    input_counts = Counter(corpus.EDGE_CASE_DOCS * 2)
    sampled_counts = corpus.to_multiset(rows, *Doc._fields)
    assert {count / input_counts[doc] for doc, count in sampled_counts.items()} == {
        1,
        2,
    }
    assert all(brute.words(row.text) for row in rows)
    assert None in {row.source for row in rows} & {row.doc_id for row in rows}


def test_shards_preserve_mix_order_and_proportions(spark):
    docs = [
        Doc(n, corpus.generate_text(n, 20 + n % 7), source="abc"[n % 3])
        for n in range(3_000)
    ]
    docs = corpus.create_docs_df(spark, docs)
    sharded_df = corpus_pipeline.shard(
        spark, materialize(corpus_pipeline.mix(spark, docs, "")), ""
    )
    rows = plain.rows(sharded_df, "shard", "slot", "doc_id", "source")

    mix_order = plain.rows(
        explode_sampled_documents(production_mix(docs)), "offset", "doc_id"
    )
    shard_by_doc_id = {doc_id: shard for shard, _, doc_id, _ in rows}
    assert [row[2] for row in rows] == sorted(
        (doc_id for _, doc_id in mix_order), key=shard_by_doc_id.get
    )
    prefix_counts = Counter(source for _, slot, _, source in rows if slot < 40)
    shares = {source: n / prefix_counts.total() for source, n in prefix_counts.items()}
    assert shares == pytest.approx(
        {"a": 2 / 4.5, "b": 5 / 13.5, "c": 2.5 / 13.5}, abs=0.02
    )


def test_fully_filtered_run_returns_no_rows_and_leaves_one_scratch_table(
    spark, sample_dir, tmp_path
):
    docs = corpus.create_docs_df(spark, [Doc(1, None), Doc(None, "")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(scratch_dir.glob("leadloom/*"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch_dir.glob("leadloom/*")) - existing_tables) == 1
    assert result_df.columns == [*docs.columns, "size", "shard", "slot"]
    assert result_df.isEmpty()
