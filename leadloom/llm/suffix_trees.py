"""Find maximal repeats using a word-level suffix tree partitioned by prefix.

Nodes shallower than the minimum repeat length are irrelevant, so the tree is first partitioned at
that depth. A subtree can contain a maximal repeat only if its suffixes come from multiple documents
and are preceded by different words. These subtrees are packed into groups that fit in task memory
and then built to full depth. The deepest node that a leaf shares with an earlier document gives the
repeat length.

Subtrees are assigned to groups by ``home``, the longest passage that contains their root prefix.
Subtrees with the same ``home`` have mostly overlapping suffixes, so each passage is shuffled once
for all of them. A ``home`` that is too large for one group is first pruned block by block: a suffix
that occurs in full in an earlier document is resolved. The remaining suffixes are partitioned by
progressively longer prefixes in :mod:`leadloom.llm.descent`.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    xxhash64,
    zeroifnull,
)

from leadloom.llm.batches import split_words
from leadloom.llm.descent import find_longest_repeats
from leadloom.llm.subtrees import Subtrees
from leadloom.operators.rows import union_batches
from leadloom.sources.scratch import materialize, materialize_with_metrics

GROUP_WORDS = 300_000

# Minimum block capacity, as a multiple of the block's longest passage, regardless of its length.
_PASSAGES_PER_BLOCK = 4

# The longest repeat found so far for a leaf. If another group could yield a longer repeat for this
# leaf or others, the leaf is unresolved and ``open_words`` holds its suffix length.
_LEAF_SCHEMA = "passage_id bigint, start bigint, end bigint, open_words bigint"


def find_maximal_repeats(
    passages: DataFrame, min_words: int, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return maximal spans ``(passage_id, start, end)`` that occur under a smaller ``first_id``.

    ``passages`` is a materialized table of ``(passage_id, first_id, passage)``. Each passage has at
    least ``min_words`` words, separated by single spaces. Each task processes groups of about
    ``group_words`` words.
    """
    leaves = _partition_by_prefix(passages, min_words, group_words)
    repeats, max_open_words = materialize_with_metrics(leaves, F.max("open_words"))
    if max_open_words:
        unresolved = repeats.where("open_words > 0")
        repeats = union_batches(
            repeats,
            find_longest_repeats(unresolved, passages, min_words, max_open_words),
        )

    passage_window = Window.partitionBy("passage_id").orderBy("start", desc("end"))
    max_previous_end = F.max("end").over(
        passage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.where(col("end") - col("start") >= min_words)
        .withColumn("reach", zeroifnull(max_previous_end))
        .where("end > reach")
        .select("passage_id", "start", "end")
    )


def _group_suffixes_by_prefix(passages: DataFrame, depth: int) -> DataFrame:
    """Return suffix ``starts`` and the maximum suffix length ``n_words`` per ``home`` and passage."""
    suffixes = (
        passages.withColumn("words", split("passage", " "))
        .withColumn("start", explode_outer(sequence(lit(0), size("words") - depth)))
        .selectExpr(
            "passage_id",
            "first_id",
            "start",
            "size(words) AS length",
            f"xxhash64(slice(words, start + 1, {depth})) AS root",
            "if(start > 0, xxhash64(words[start - 1]), passage_id) AS before",
        )
    )
    # A hash collision only puts roots in the same group, where the actual words are compared.
    roots = (
        suffixes.groupBy("root")
        .agg(
            expr("max(shiftleft(bigint(length), 32) + hash(passage_id)) AS home"),
            expr(
                "min(first_id) < max(first_id) AND min(before) < max(before) AS is_wanted"
            ),
        )
        .where("is_wanted")
    )
    return (
        suffixes.join(materialize(roots), "root")
        .repartition("passage_id")
        .groupBy("passage_id", "home")
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            expr("max(length - start) AS n_words"),
        )
    )


def _partition_by_prefix(
    passages: DataFrame, min_words: int, group_words: int
) -> DataFrame:
    leaves, n_words = materialize_with_metrics(
        _group_suffixes_by_prefix(passages, min_words), F.sum("n_words")
    )
    max_suffix_words = F.max("n_words").cast("bigint")
    block_words = greatest(lit(group_words), _PASSAGES_PER_BLOCK * max_suffix_words)
    n_blocks = ceil(F.sum("n_words") / block_words).alias("n_blocks")
    skewed_keys = materialize(
        leaves.groupBy("home").agg(n_blocks).where("n_blocks > 1")
    )
    block_key = xxhash64("home", pmod(xxhash64("passage_id"), "n_blocks"))
    return (
        leaves.join(skewed_keys, "home", "left")
        .join(passages, "passage_id")
        .select(
            pmod(block_key, lit(math.ceil((n_words or 1) / group_words))).alias(
                "group"
            ),
            isnotnull("n_blocks").alias("is_split"),
            *("passage_id", "first_id", "starts"),
            _take_last_words(col("n_words")),
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _build_subtree_leaves(min_words, group), _LEAF_SCHEMA
        )
    )


def _take_last_words(n_words: Column) -> Column:
    suffix = call_function("substring_index", "passage", lit(" "), -n_words.cast("int"))
    return suffix.alias("text")


class _SubtreeGroup:
    """Full-depth subtrees built from rows of suffix ``starts`` and ``text`` from the first start."""

    def __init__(self, rows: pa.Table):
        words = split_words(rows["text"].combine_chunks())
        starts = rows["starts"].combine_chunks()
        self.rows = pc.list_parent_indices(starts).to_numpy()
        self._passages = rows["passage_id"].to_numpy()[self.rows]
        self._starts = starts.flatten().to_numpy().astype(np.int64)
        offsets = words.bounds[:-1] - pc.list_element(starts, 0).to_numpy()
        self._places = self._starts + offsets[self.rows]
        self.trees = Subtrees(words, self._places)
        self.depths = self.trees.deepest_with_earlier(
            rows["first_id"].to_numpy()[self.rows]
        )

    def leaves(self, min_words: int, possible_depths: np.ndarray) -> pa.Table:
        """Return leaves whose repeat is not a suffix of another repeat, plus unresolved leaves."""
        is_unresolved = np.maximum(self.depths, min_words - 1) < possible_depths
        ends = self._places + self.depths
        is_maximal = ends > np.append(0, np.maximum.accumulate(ends)[:-1])
        columns = {
            "passage_id": self._passages,
            "start": self._starts,
            "end": self._starts + self.depths,
            "open_words": self.trees.lengths * is_unresolved,
        }
        return pa.table(columns).filter(
            is_unresolved | (is_maximal & (self.depths >= min_words))
        )


def _build_subtree_leaves(min_words: int, rows: pa.Table) -> pa.Table:
    group = _SubtreeGroup(rows)
    return group.leaves(
        min_words, group.trees.lengths * rows["is_split"].to_numpy()[group.rows]
    )
