"""Find repeated spans in suffix subtrees that are too large for a single task.

The subtree is never built. Instead, each leaf descends from the subtree's root in rounds of
decreasing stride. In each round it stops at the deepest node shared with an earlier document, and
the next round resumes from that node.

A node is identified by a 128-bit digest of its path, so leaf rows stay narrow regardless of suffix
length. Each passage is shuffled once per round, even if it repeats a single word and therefore
contains many leaves.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, rank, row_number, struct
from xxhash import xxh3_128_digest

from leadloom.llm.batches import (
    SLICE_BYTES,
    WordBatch,
    slice_by_size,
    split_words,
    to_utf8_buffer,
)
from leadloom.operators.rows import repartition_for_fanout
from leadloom.sources.scratch import materialize, materialize_steps

# Each round divides the previous round's stride by this factor. Must be a power of two.
_STRIDES = 16

_NODE = ["node_high", "node_low"]
_EDGE = ["edge_high", "edge_low"]
_COLUMNS = ["passage_id", "first_id", "start", "depth", *_NODE, *_EDGE]


def find_longest_repeats(
    leaves: DataFrame, passages: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Return the ``end`` of each leaf's longest prefix shared with a leaf of smaller ``first_id``.

    ``leaves`` holds the ``(passage_id, start)`` of suffixes of ``min_words`` to ``max_words``
    words. Leaves that share fewer than ``min_words`` words are dropped.
    """
    strides = [1]
    while strides[0] * _STRIDES <= max_words - min_words:
        strides.insert(0, strides[0] * _STRIDES)
    passages = materialize(
        passages.join(leaves.hint("merge"), "passage_id", "left_semi")
    )
    null_node_cols = (f"bigint(NULL) AS {name}" for name in _NODE)
    initial_leaves = leaves.selectExpr(
        "passage_id", "start", f"{min_words}L AS depth", *null_node_cols
    )
    final_leaves = materialize_steps(
        initial_leaves,
        (partial(_descend_one_stride, passages, stride) for stride in strides),
    )
    return final_leaves.where("is_repeat").selectExpr(
        "passage_id", "start", "start + depth AS end"
    )


def _descend_one_stride(
    passages: DataFrame, stride: int, leaves: DataFrame
) -> DataFrame:
    """Return each ``is_repeat`` leaf at its deepest shared node, plus one earliest leaf per edge.

    Leaves on the same edge are identical for a full stride, so the earliest ones represent the rest
    in the next round.
    """
    collected_leaves = collect_list(struct("start", "depth", *_NODE)).alias("leaves")
    edge_window = Window.partitionBy(*_EDGE).orderBy("first_id")
    earliest_leaves = materialize(
        repartition_for_fanout(leaves, "passage_id")
        .groupBy("passage_id")
        .agg(collected_leaves)
        .join(passages.hint("merge"), "passage_id")
        .mapInArrow(
            partial(_iter_edge_batches, stride),
            ", ".join(f"{name} bigint" for name in _COLUMNS),
        )
        .withColumn("rank", rank().over(edge_window))
        .where("rank = 1")
        .withColumn("stands_for_edge", row_number().over(edge_window) == 1)
        .drop("rank", *_EDGE)
    )
    first_id_ranges = earliest_leaves.groupBy(*_NODE).agg(
        F.min("first_id").alias("lowest"), F.max("first_id").alias("highest")
    )
    return (
        earliest_leaves.join(
            materialize(first_id_ranges.where("lowest < highest")), _NODE
        )
        .withColumn("is_repeat", expr("first_id > lowest"))
        .where("is_repeat OR stands_for_edge")
        .select("passage_id", "start", "depth", *_NODE, "is_repeat")
    )


def _iter_edge_batches(
    stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_by_size(
            np.diff(to_utf8_buffer(batch["passage"])[1]), SLICE_BYTES
        ):
            yield from _edges(batch[start:end], stride)


def _edges(batch: pa.RecordBatch, stride: int) -> Iterator[pa.RecordBatch]:
    """Yield each leaf's current node and outgoing edge, one batch per stride in the round."""
    words = split_words(batch["passage"])
    leaves = batch["leaves"].flatten()
    row_indices = np.repeat(
        np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy()
    )
    passage_ids, first_ids = (
        batch[name].to_numpy()[row_indices] for name in ("passage_id", "first_id")
    )
    starts, depths = (leaves.field(name).to_numpy() for name in ("start", "depth"))
    offsets = words.bounds[row_indices] + starts
    ends = words.bounds[row_indices + 1]

    path_digests = _hash_words(words)
    if leaves.field(_NODE[0]).null_count:
        nodes = reduce(
            _combine_digests, (path_digests[offsets + i] for i in range(depths[0]))
        )
    else:
        nodes = np.stack([leaves.field(name).to_numpy() for name in _NODE], axis=1)
    for level in range(stride.bit_length() - 1):
        path_digests = _combine_digests(
            path_digests, np.roll(path_digests, -(1 << level), axis=0)
        )

    # A leaf that ends mid-stride gets a unique edge, derived from its own key.
    leaf_keys, active = np.stack([passage_ids, starts], axis=1), np.arange(len(starts))
    for _ in range(_STRIDES):
        positions = offsets[active] + depths[active]
        in_bounds = positions + stride <= ends[active]
        edges = _combine_digests(
            nodes,
            np.where(
                in_bounds[:, None],
                path_digests[positions * in_bounds],
                leaf_keys[active],
            ),
        )
        columns = (
            column[active] for column in (passage_ids, first_ids, starts, depths)
        )
        yield pa.record_batch([*columns, *nodes.T, *edges.T], names=_COLUMNS)
        active, nodes, depths = active[in_bounds], edges[in_bounds], depths + stride


def _hash_words(words: WordBatch) -> np.ndarray:
    codes, vocabulary = words.coded()
    digests = b"".join(
        map(xxh3_128_digest, vocabulary.cast(pa.large_binary()).to_pylist())
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2)[codes]


def _combine_digests(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the digest of each ``left`` path concatenated with its ``right`` path."""
    return _rehash_digests(_rehash_digests(left) + right)


def _rehash_digests(digests: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(digests.ravel()).view(np.int64).reshape(-1, 2)
