"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

LPT sorts groups by descending size and assigns each to the least loaded shard. Groups of equal size
are interchangeable, so the heap needs only a size histogram: it determines how many groups of each
size every shard gets, and Spark determines which ones by ranking the groups within each size.

A corpus of ``n`` bytes has at most ``sqrt(2 * n)`` distinct sizes, which are processed as a stream.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, tee

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from leadloom.errors import InputError
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    temp_column_name,
    cast_key_like,
)
from leadloom.llm.running import add_prefix_sums
from leadloom.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 8

_SIZES_PER_BATCH = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: Column | str = "text",
    order: Column | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, a contiguous row index within the shard.

    Rows with the same ``group_by`` value form a group and go to the same shard. Slots follow
    ``order`` if given, and otherwise keep each group contiguous. Nulls form their own group, separate
    from empty texts. A row's size is its text's UTF-8 bytes plus 8, so null or empty text has size 8.
    Duplicate rows are each counted and each get a slot. Ties are broken by hash for equal-sized
    groups and by shard number for equally loaded shards, so the result is deterministic. With fewer
    groups than shards, the last shards stay empty.
    """
    if n_shards < 1:
        raise InputError("n_shards must be at least 1")
    order_cols = [] if order is None else [order.alias("order")]
    member_key = struct(
        *order_cols,
        xxhash64(group_by).alias("group"),
        document_key().alias(DOCUMENT_KEY)
    )
    size = zeroifnull(octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES
    members = materialize(
        docs.groupBy(member_key.alias("member")).agg(
            F.sum(size).alias("bytes"), F.count("*").alias("n_rows")
        )
    ).withColumn("group", col("member.group"))

    groups = members.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    with_shards = members.join(
        materialize(_assign_groups_to_shards(groups, n_shards)), "group"
    )
    with_slots = add_prefix_sums(
        with_shards, ["shard"], ["member"], {"slot": col("n_rows")}
    )

    key_col = temp_column_name(docs)
    duplicate_index = (
        row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    )
    return (
        docs.withColumns(
            {key_col: cast_key_like(member_key, with_slots, "member"), "size": size}
        )
        .drop("shard", "slot")
        .join(with_slots.select(col("member").alias(key_col), "shard", "slot"), key_col)
        .withColumn("slot", col("slot") + duplicate_index)
        .drop(key_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    groups = materialize(groups)
    histogram = (
        groups.groupBy("bytes")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("bytes"))
    )
    plan = histogram.mapInArrow(
        partial(_plan_shards_by_size, n_shards),
        "bytes bigint, shards array<bigint>, ends array<bigint>",
    )
    return (
        add_prefix_sums(groups, ["bytes"], ["group"], {"rank": lit(1)})
        .join(materialize(plan), "bytes")
        .selectExpr(
            "group", "int(shards[size(filter(ends, stop -> stop <= rank))]) AS shard"
        )
    )


def _plan_shards_by_size(
    n_shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each size, yield the ``shards`` that get its groups and each shard's exclusive end rank."""
    histogram_rows = (row for batch in histogram for row in batch.to_pylist())
    sizes, size_counts = tee((row["bytes"], row["count"]) for row in histogram_rows)
    plan = (
        {
            "bytes": size,
            "shards": list(allocation),
            "ends": list(accumulate(allocation.values())),
        }
        for (size, _), allocation in zip(
            sizes, allocate_largest_first(size_counts, n_shards), strict=True
        )
    )
    for rows in batched(plan, _SIZES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def allocate_largest_first(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[Counter]:
    """For each ``(size, count)`` of groups, yield the number of groups allocated to each shard.

    The result matches assigning groups one at a time through the heap, but the cost is independent
    of the counts: a large count first fills the least loaded shards up to a common target load.
    """
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in size_counts:
        allocation = Counter()
        if count > n_shards:
            cumulative_loads = accumulate(load for load, _ in sorted(heap))
            target_load = min(
                (total + size * count) // n
                for n, total in enumerate(cumulative_loads, 1)
            )
            allocation = +Counter(
                {shard: (target_load - load) // size for load, shard in heap}
            )
            heap = sorted(
                (load + allocation[shard] * size, shard) for load, shard in heap
            )
        for _ in range(count - allocation.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield allocation
