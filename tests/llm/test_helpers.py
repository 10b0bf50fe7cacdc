import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from leadloom.llm.batches import compute_in_slices, split_words
from leadloom.llm.documents import broadcast_if_small
from leadloom.llm.running import add_prefix_sums
from leadloom.llm.spans import merge_spans
from tests import plain
from tests.llm import brute


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é\t\n\x0b\u00a0😀", max_size=12)),
    st.integers(0, 2),
)
def test_split_words_matches_regex_tokenizer(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    actual = pa.LargeListArray.from_arrays(words.bounds, words.values).to_pylist()
    assert actual == [brute.words(text) for text in texts[offset:]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_slices_respect_soft_limit_and_cover_all_items(sizes, limit):
    def get_sizes(batch: slice):
        assert sum(sizes[batch][:-1]) < limit
        return {"size": sizes[batch]}

    assert (
        compute_in_slices(get_sizes, np.array(sizes, np.int64), limit)["size"].tolist()
        == sizes
    )


def test_prefix_sums_carry_across_partitions_of_skewed_key(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randint(0, 9))
        for n in range(400)
    ]
    df = plain.create_df(spark, rows, "key string, n int, amount int")
    totals, expected = Counter(), []
    for key, n, amount in rows:
        expected.append((n, totals[key]))
        totals[key] += amount
    result_df = add_prefix_sums(df, ["key"], ["n"], {"before": col("amount")})
    assert plain.rows(result_df, "n", "before") == expected


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 5, 11),
        (1, 11, 12),
        (1, 13, 14),
        (1, 13, 14),
        (2, 1, 2),
    ]
    merged_df = merge_spans(
        plain.create_df(spark, spans, "id int, start int, end int"), "id", "spans"
    )
    assert plain.rows(merged_df) == [(1, [(0, 12), (13, 14)]), (2, [(1, 2)])]


def test_table_over_size_limit_is_not_broadcast(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, max_bytes=100) is df
    assert broadcast_if_small(df) is not df
