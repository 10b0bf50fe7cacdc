"""Bloom filter pruning of rows that cannot match in a join, applied before any shuffle.

The other side's join keys are aggregated into a Bloom filter of bounded size. Like a broadcast
join, this avoids shuffling the large side, but the other side's rows never go through the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, explode, expr, get, xxhash64

from leadloom.operators.rows import union_batches
from leadloom.sources.scratch import hint_shuffle_if_large

# Four keys per 64-bit word give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_MIN_WORDS = 1 << 10

# Caps the filter at 16 MB. Beyond its capacity, the false positive rate increases.
MAX_WORDS = 1 << 21

_HASH_COLUMN = "key_filter_digest"


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Keep the rows that match ``keys`` on the ``on`` columns, plus a few false positives.

    ``n_keys`` is the approximate number of keys, used to size the filter.
    """
    hashed, might_match = _build_bloom_predicate(rows, keys, on, n_keys)
    return hashed.where(might_match).drop(_HASH_COLUMN)


def sparse_left_join(
    rows: DataFrame, few: DataFrame, on: Sequence[str], n_few: int
) -> DataFrame:
    """Left join to a materialized table. Rows rejected by the Bloom filter bypass the join."""
    hashed, might_match = _build_bloom_predicate(rows, few, on, n_few)
    joined = hashed.where(might_match).join(
        hint_shuffle_if_large(few, n_few), list(on), "left"
    )
    return union_batches(joined, hashed.where(~might_match)).drop(_HASH_COLUMN)


def _build_bloom_predicate(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> tuple[DataFrame, Column]:
    n_words = min(max(n_keys // _KEYS_PER_WORD, _MIN_WORDS), MAX_WORDS)
    word_index = expr(f"int(pmod({_HASH_COLUMN} >> 24, {n_words}))")
    bitmask = expr(
        " | ".join(
            f"(1L << int(({_HASH_COLUMN} >> {n}) & 63))" for n in range(0, 24, 6)
        )
    )

    # Cast both sides to common types, because equal values of different types hash differently.
    common_dtypes = rows.select(*on).union(keys.select(*on)).dtypes
    key_hash = xxhash64(*(col(name).cast(dtype) for name, dtype in common_dtypes))
    zero_words = keys.sparkSession.range(n_words).selectExpr(
        "int(id) AS slot", "0L AS word"
    )
    bitset = (
        zero_words.union(
            keys.select(key_hash.alias(_HASH_COLUMN)).select(word_index, bitmask)
        )
        .groupBy("slot")
        .agg(bit_or("word").alias("word"))
        .agg(expr("sort_array(collect_list((slot, word))).word"))
    )
    # The explode blocks predicate pushdown, which would recompute the hash for every reference.
    hashed = rows.withColumn(_HASH_COLUMN, explode(array(key_hash)))
    return hashed, get(bitset.scalar(), word_index).bitwiseAND(bitmask) == bitmask
