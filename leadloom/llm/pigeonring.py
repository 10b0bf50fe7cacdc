"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle.

The bits are split into ``d + 1`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``n`` consecutive segments has at
most ``n * d / (d + 1)`` differing bits, the chain's error budget (Qin and Xiao, VLDB 2018).

A one-segment chain has a budget of 0, so candidates are bucketed by its value. Longer chains prune
the pairs in a bucket before the full Hamming check. They also split oversized buckets without
losing matches: with a budget of ``b``, at least one of any ``b + 1`` parts of a chain must match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from leadloom.llm.batches import slice_by_size
from leadloom.operators.rows import union_batches
from leadloom.sources.scratch import materialize

MAX_BUCKET_SIZE = 512

_BUCKET_KEYS = ["first", "mask", "value"]
_SLICE_FINGERPRINTS = 1 << 16


@dataclass(frozen=True)
class RingConfig:
    """Segment masks and error budgets for a given Hamming distance."""

    distance: int

    def chains(self, first_segment: int) -> list[tuple[int, int]]:
        """Return the mask and budget of each chain from ``first_segment``, up to the full ring."""
        segments = _split_mask(-1, self.distance + 1)
        segments = segments[first_segment:] + segments[:first_segment]
        lengths = range(1, len(segments) + 1)
        return [
            (sum(segments[:n]), n * self.distance // len(segments)) for n in lengths
        ]

    def refinements(self, first_segment: int, mask: int) -> list[int]:
        """Return longer masks such that any viable pair matching on ``mask`` also matches on one.

        Uses the chain that adds the most bits relative to its replication factor.
        """

        def score_chain(chain: tuple[int, int]) -> float:
            chain_mask, budget = chain
            return (
                len(_get_set_bits(chain_mask & ~mask))
                // (budget + 1)
                / math.log(budget + 1)
            )

        chain_mask, budget = max(self.chains(first_segment)[1:], key=score_chain)
        return [mask | part for part in _split_mask(chain_mask & ~mask, budget + 1)]


def link_fingerprints(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``distance``.

    The ``fingerprint`` values must be distinct. Buckets larger than ``max_bucket_size`` are split
    until they fit rather than truncated. Each bucket emits fewer edges than it has members.
    """
    ring = RingConfig(distance)
    spark = fingerprints.sparkSession
    # Above this size, a bucket has more free bits than split parts, so splitting makes progress.
    max_bucket_size = max(max_bucket_size, 2**distance)
    segments = lit(
        [ring.chains(first_segment)[0][0] for first_segment in range(distance + 1)]
    )
    masks = posexplode(segments.cast("array<bigint>")).alias("first", "mask")
    members = fingerprints.select("fingerprint", masks)
    edge_dfs = []
    while True:
        members = members.withColumn("value", expr("fingerprint & mask"))
        oversized_buckets = materialize(
            members.groupBy(*_BUCKET_KEYS).count().where(col("count") > max_bucket_size)
        )
        buckets = (
            members.join(oversized_buckets, _BUCKET_KEYS, "left_anti")
            .groupBy(struct(*_BUCKET_KEYS).alias("bucket"))
            .agg(sort_array(collect_list("fingerprint")).alias("members"))
            .where("size(members) > 1")
            .select("bucket.first", "members")
        )
        edge_dfs.append(
            materialize(
                buckets.mapInArrow(partial(_link_buckets, ring), "a bigint, b bigint")
            )
        )
        # Safe to collect: the possible masks depend only on the ring, not on the data size.
        refinements = [
            {"first": first_segment, "mask": mask, "finer": refined_mask}
            for first_segment, mask in oversized_buckets.select("first", "mask")
            .distinct()
            .collect()
            for refined_mask in ring.refinements(first_segment, mask)
        ]
        if not refinements:
            return union_batches(*edge_dfs)
        members = materialize(
            members.join(oversized_buckets, _BUCKET_KEYS, "left_semi")
            .join(
                spark.createDataFrame(pa.Table.from_pylist(refinements)),
                ["first", "mask"],
            )
            .select("fingerprint", "first", col("finer").alias("mask"))
            .distinct()
        )


def _get_set_bits(mask: int) -> list[int]:
    """Return the set bits of a mask as signed 64-bit integers, matching Spark's ``bigint``."""
    return [bit for bit in (*(1 << n for n in range(63)), -1 << 63) if mask & bit]


def _split_mask(mask: int, n_parts: int) -> list[int]:
    bits = _get_set_bits(mask)
    bounds = [part * len(bits) // n_parts for part in range(n_parts + 1)]
    return [sum(bits[bounds[part] : bounds[part + 1]]) for part in range(n_parts)]


def _link_buckets(
    ring: RingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_segments = batch["first"].to_numpy()
        for first_segment in np.unique(first_segments).tolist():
            buckets = batch["members"].filter(first_segments == first_segment)
            bucket_sizes = buckets.value_lengths().to_numpy()
            for start, end in slice_by_size(bucket_sizes, _SLICE_FINGERPRINTS):
                fingerprints = buckets[start:end].flatten().to_numpy()
                roots = fingerprints[
                    _find_component_roots(
                        fingerprints,
                        bucket_sizes[start:end],
                        ring.chains(first_segment),
                    )
                ]
                is_non_root = roots != fingerprints
                yield pa.record_batch(
                    {"a": fingerprints[is_non_root], "b": roots[is_non_root]}
                )


def _find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, chains: list[tuple[int, int]]
) -> np.ndarray:
    """For each member of the concatenated buckets, return the smallest index in its component."""
    parent = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    for offset in range(1, bucket_sizes.max()):
        a = left = left[left + offset < bucket_ends[left]]
        diff_bits = fingerprints[a] ^ fingerprints[a + offset]
        # The last chain covers the whole ring, so it performs the full Hamming distance check.
        for mask, budget in chains[1:]:
            within_budget = (
                np.bitwise_count((diff_bits & mask).view(np.uint64)) <= budget
            )
            a = a[within_budget]
            diff_bits = diff_bits[within_budget]
        a, b = parent[a], parent[a + offset]
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
    return parent
