"""Hash-based prefilter for passages that may occur in more than one document.

Most suffixes become unique well before the minimum repeat length. The prefilter identifies them at
a shuffle cost of four bytes each, so only the rest are shuffled with their text. It has no false
negatives, and its false positive rate on unique windows is about one in a thousand.

Documents are hash-partitioned into blocks. Each block sends its distinct short window hashes to the
buckets that own them, and each bucket replies with those also seen in another block. Blocks and
buckets scale with the square root of the corpus size, so every message carries many hashes. At
100 TB, each covers about 100 MB of text. A task processes its blocks or buckets one at a time.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from leadloom.llm.batches import WordBatch, sizes_to_offsets, split_words
from leadloom.llm.documents import DOCUMENT_KEY, document_key

BLOCK_BYTES = 4 << 20

# Minimum target bytes of text per bucket (about two million 32-bit hashes) and per message.
_BUCKET_BYTES = 12 << 20
_MESSAGE_BYTES = 100
_MESSAGE_SCHEMA = "bucket int, sender int, hashes binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_passages(
    docs: DataFrame, window_size: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(document, start, passage)`` rows covering every window shared by two documents.

    A passage is a maximal run of candidate windows of ``window_size`` words, joined by single
    spaces. ``start`` is the index of its first word in the document.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scaled_bytes = math.isqrt(n_bytes * _MESSAGE_BYTES)
    n_blocks, n_buckets = (
        n_partitions * (n_bytes // (max(min_bytes, scaled_bytes) * n_partitions) + 1)
        for min_bytes in (block_bytes, _BUCKET_BYTES)
    )
    blocks = (
        docs.select(document_key().alias(DOCUMENT_KEY), "text")
        .withColumn("block", pmod(xxhash64(DOCUMENT_KEY), lit(n_blocks)).cast("int"))
        .repartitionById(n_partitions, "block")
    )
    replies = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: _bucket_window_hashes(window_size, n_buckets, block),
            _MESSAGE_SCHEMA,
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_hashes, _MESSAGE_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.repartitionById(n_partitions, "sender").groupBy("sender"))
        .applyInArrow(
            lambda block, block_replies: _passages(
                window_size, n_buckets, block, block_replies
            ),
            f"{DOCUMENT_KEY} struct<id: long, digest: long>, start long, passage string",
        )
    )


def _bucket_window_hashes(
    window_size: int, n_buckets: int, block: pa.Table
) -> pa.Table:
    hashes = np.sort(_hash_windows(_tokenize_block(block), window_size, n_buckets))
    hashes = hashes[np.diff(hashes, prepend=-1) > 0]
    sizes = np.bincount(hashes >> 32)
    buckets = np.flatnonzero(sizes).astype(np.int32)
    sender = np.full(len(buckets), block["block"][0].as_py(), np.int32)
    return pa.table(
        {
            "bucket": buckets,
            "sender": sender,
            "hashes": _pack_hashes(hashes, sizes[buckets]),
        }
    )


def _find_shared_hashes(bucket: pa.Table) -> pa.Table:
    hashes, sizes = _unpack_hashes(bucket)
    sorted_hashes = np.sort(hashes)
    is_shared = _is_in(
        hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    sizes = np.diff(sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)])
    replies = bucket.select(["bucket", "sender"])
    return replies.append_column(
        "hashes", _pack_hashes(hashes[is_shared], sizes)
    ).filter(sizes > 0)


def _passages(
    window_size: int, n_buckets: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    words = _tokenize_block(block)
    starts = words.window_starts(window_size)
    hashes = _hash_windows(words, window_size, n_buckets)
    doc_indices = words.owners()[starts]
    codes, unique_hashes = pd.factorize(hashes)
    low_bits, sizes = _unpack_hashes(replies)
    high_bits = replies["bucket"].to_numpy().astype(np.int64) << 32
    is_shared = _is_in(unique_hashes, np.repeat(high_bits, sizes) | low_bits)
    doc_by_hash = np.zeros(len(unique_hashes), np.int64)
    doc_by_hash[codes] = doc_indices
    is_shared[codes[doc_indices != doc_by_hash[codes]]] = True

    starts = starts[is_shared[codes]]
    doc_indices = doc_indices[is_shared[codes]]
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) > 1) | (np.diff(doc_indices, prepend=-1) > 0)
    )
    passage_starts = starts[run_starts]
    doc_indices = doc_indices[run_starts]
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1
    offsets = sizes_to_offsets(lengths)
    passage_words = words.values.take(
        np.arange(offsets[-1]) + np.repeat(passage_starts - offsets[:-1], lengths)
    )
    passages = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, passage_words.cast(pa.string())), " "
    )
    keys = (
        block[DOCUMENT_KEY]
        .take(doc_indices)
        .cast(pa.struct({"id": pa.int64(), "digest": pa.int64()}))
    )
    return pa.table(
        {
            DOCUMENT_KEY: keys,
            "start": passage_starts - words.bounds[doc_indices],
            "passage": passages,
        }
    )


def _tokenize_block(block: pa.Table) -> WordBatch:
    return split_words(block["text"].combine_chunks())


def _hash_windows(words: WordBatch, window_size: int, n_buckets: int) -> np.ndarray:
    """Hash each window, encoding its bucket ID above the low 32 bits."""
    codes, unique_words = words.coded()
    word_bytes = unique_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[codes]
    hashes = np.zeros(max(len(codes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return (
        hashes[words.window_starts(window_size)] % np.uint64(n_buckets << 32)
    ).astype(np.int64)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.array(pc.is_in(values, pa.array(value_set)))


def _pack_hashes(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = (4 * sizes_to_offsets(sizes)).astype(np.int32)
    data = hashes.astype(np.uint32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_hashes(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    packed = messages["hashes"].to_pylist()
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return np.frombuffer(b"".join(packed), np.uint32), sizes
