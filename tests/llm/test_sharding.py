import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadloom import InputError
from leadloom.llm import queries
from leadloom.llm.sharding import assign_shards, allocate_largest_first, write_shards
from tests.llm import brute, corpus
from tests.llm.corpus import Doc


def check_schedule(assignments, n_shards):
    """Check ``(group, size, shard, slot)`` rows against greedy largest-first (LPT) scheduling."""
    group_sizes = Counter()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for group, size, shard, slot in assignments:
        group_sizes[group] += size
        loads[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_group[group].add(shard)
    assert loads == brute.compute_shard_loads(group_sizes.values(), n_shards)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 200), max_size=8),
    st.integers(1, 7),
)
def test_batched_allocation_matches_per_group_allocation(histogram, n_shards):
    runs = sorted(histogram.items(), reverse=True)
    loads = Counter()
    for (size, _), allocation in zip(
        runs, allocate_largest_first(runs, n_shards), strict=True
    ):
        loads.update({shard: size * count for shard, count in allocation.items()})
    assert loads == brute.compute_shard_loads(Counter(histogram).elements(), n_shards)


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    rows = corpus.collect_and_check_columns(assign_shards(odd_docs, 7))
    expected = Counter(
        (*doc[:2], len((doc.text or "").encode()) + 8) for doc in corpus.EDGE_CASE_DOCS
    )
    assert corpus.to_multiset(rows, "doc_id", "text", "size") == expected
    check_schedule(
        corpus.to_multiset(rows, "text", "size", "shard", "slot").elements(), 7
    )


def test_large_texts_are_scheduled_by_exact_size(spark):
    sizes = random.Random(1).sample(range(40_000, 40_500), 300)
    docs = corpus.create_docs_df(
        spark, [Doc(n, "x" * size) for n, size in enumerate(sizes)]
    )
    check_schedule(
        assign_shards(docs, 24).select("doc_id", "size", "shard", "slot").collect(), 24
    )


def test_texts_are_shuffled_once(odd_docs, steps_after_scan):
    assert steps_after_scan(assign_shards(odd_docs, 7)).count("Exchange") == 1


def test_colocates_rows_by_custom_key_and_writes_in_slot_order(spark, tmp_path):
    docs = [Doc(n, "same", source="hot" if n % 3 == 0 else f"s{n}") for n in range(90)]
    write_shards(
        assign_shards(corpus.create_docs_df(spark, docs), 4, "source"),
        str(tmp_path / "shards"),
    )
    rows = pq.read_table(tmp_path / "shards").to_pylist()
    check_schedule(
        corpus.to_multiset(rows, "source", "size", "shard", "slot").elements(), 4
    )
    assert [row["slot"] for row in rows] == [
        *range(30),
        *range(20),
        *range(20),
        *range(20),
    ]


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 3).select("size", "shard", "slot").collect() == []
    with pytest.raises(InputError):
        assign_shards(no_docs, 0)


def test_query_produces_balanced_shards(spark, sample_dir, sample):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    texts = {doc.doc_id: doc.text for doc in sample}
    expected = Counter(
        (n, zlib.crc32(text.encode()), "bytes", None) for n, text in texts.items()
    )
    assert (
        corpus.to_multiset(rows, "doc_id", "text_crc32", "law", "grown_shard")
        == expected
    )
    check_schedule(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in rows], 24
    )
