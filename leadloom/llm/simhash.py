"""Near-duplicate detection using SimHash fingerprints."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from leadloom.errors import InputError
from leadloom.llm.batches import (
    SLICE_BYTES,
    TextMetricFn,
    WordBatch,
    compute_text_metrics,
    sizes_to_offsets,
    iter_text_chunks,
    with_long_text_fallback,
    split_words,
    to_utf8_buffer,
)
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    temp_column_name,
    cast_key_like,
)
from leadloom.llm.pigeonring import link_fingerprints
from leadloom.operators.components import connected_components
from leadloom.sources.scratch import materialize

HASH_SEED = 42
MAX_HAMMING_DISTANCE = 12


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents transitively linked by fingerprints within Hamming distance ``distance``.

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes, so a
    tie gives 0. Shingles are built from ASCII-lowercased words and are not deduplicated. A text with
    fewer than ``shingle_words`` words is one shingle. Null or empty text has fingerprint 0, which is
    matched like any other. Adds these columns:

    * ``fingerprint``: the 64-bit SimHash, as a signed bigint
    * ``component_id``: the group's smallest ``doc_id``, or null if all of its IDs are null
    * ``representative``: whether this is the group's first document or an exact duplicate of it
    """
    return join_results(
        docs, _build_duplicate_groups(docs, shingle_words, distance), document_key()
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`group_near_duplicates`.

    Rows with the same ID and text are reduced to one. Each task deduplicates locally before the
    single shuffle of the texts, so heavily duplicated rows do not cause skew.
    """
    key_col = temp_column_name(docs)
    representatives = _build_duplicate_groups(docs, shingle_words, distance).where(
        "representative"
    )
    keyed = docs.withColumn(
        key_col, cast_key_like(document_key(), representatives, DOCUMENT_KEY)
    )
    row_number_col = temp_column_name(keyed)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    # Representative keys are unique, so an inner join is safe. A semi-join would be pushed below
    # the window and shuffle every duplicate.
    return (
        keyed.withColumn(row_number_col, row_number)
        .where(col(row_number_col) == 1)
        .join(representatives.select(col(DOCUMENT_KEY).alias(key_col)), key_col)
        .drop(key_col, row_number_col)
    )


def fingerprinter(width: int, piece_bytes: int = SLICE_BYTES) -> TextMetricFn:
    """Build an executor-side fingerprint function that splits long texts into ``piece_bytes`` chunks."""
    long_text_fn = partial(_compute_long_text_fingerprint, width, piece_bytes)
    return with_long_text_fallback(
        partial(_compute_fingerprints, width), long_text_fn, piece_bytes
    )


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise InputError(
            f"shingle_words must be positive, and distance from 0 to {MAX_HAMMING_DISTANCE}"
        )
    metrics = compute_text_metrics(
        partial(fingerprinter, shingle_words), "fingerprint bigint"
    )
    fingerprint = metrics.fingerprint.alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias(DOCUMENT_KEY), "doc_id", fingerprint
        ).distinct()
    )

    # Collapse identical fingerprints to one row before the similarity search.
    min_aggs = [
        F.min(DOCUMENT_KEY).alias(DOCUMENT_KEY),
        F.min("doc_id").alias("doc_id"),
    ]
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(*min_aggs)
    )
    components = connected_components(link_fingerprints(unique_fingerprints, distance))
    unique_fingerprints = materialize(
        unique_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        ).select(
            *unique_fingerprints.columns,
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = (
        unique_fingerprints.groupBy("component")
        .agg(*min_aggs)
        .toDF("component", "leader", "component_id")
    )
    group_lookup = unique_fingerprints.select("fingerprint", "component").join(
        materialize(representatives), "component"
    )
    return doc_fingerprints.join(group_lookup, "fingerprint").select(
        DOCUMENT_KEY,
        "fingerprint",
        "component_id",
        (col(DOCUMENT_KEY) == col("leader")).alias("representative"),
    )


def _compute_fingerprints(width: int, texts: pa.Array) -> Mapping[str, np.ndarray]:
    return _votes_to_fingerprints(
        _count_bit_votes(width, split_words(pc.ascii_lower(texts)))
    )


def _compute_long_text_fingerprint(
    width: int, piece_bytes: int, text: pa.Array
) -> Mapping[str, np.ndarray]:
    """Fingerprint a text in chunks, carrying over ``width - 1`` words so no shingle is missed."""
    margins = []
    carryover = pa.array([], pa.large_string())
    for chunk in iter_text_chunks(text, piece_bytes):
        values = pa.concat_arrays(
            [carryover, split_words(pc.ascii_lower(chunk)).values]
        )
        words = WordBatch(values, np.array([0, len(values)]), starts=None)
        if len(values) >= width:
            margins.append(_count_bit_votes(width, words))
        carryover = values[max(len(values) - width + 1, 0) :]
    return _votes_to_fingerprints(
        sum(margins) if margins else _count_bit_votes(width, words)
    )


def _votes_to_fingerprints(margins: np.ndarray) -> Mapping[str, np.ndarray]:
    return {
        "fingerprint": np.packbits(margins > 0, axis=1, bitorder="little").view("<i8")[
            :, 0
        ]
    }


def _count_bit_votes(width: int, words: WordBatch) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those without."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    buffer, byte_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    widths = np.clip(words.counts(), 1, width)
    n_shingles = words.counts() - widths + 1
    shingle_offsets = sizes_to_offsets(n_shingles)
    word_starts = np.arange(shingle_offsets[-1]) + np.repeat(
        words.bounds[:-1] - shingle_offsets[:-1], n_shingles
    )
    byte_ends = byte_offsets[word_starts + np.repeat(widths, n_shingles)] - 1

    data = buffer.tobytes()
    byte_ranges = zip(
        byte_offsets[word_starts].tolist(), byte_ends.tolist(), strict=True
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges],
        np.uint64,
    )
    has_shingles = n_shingles > 0
    votes = np.zeros((len(n_shingles), 64), np.int64)
    for bit in np.arange(64, dtype=np.uint64):
        votes[has_shingles, bit] = np.add.reduceat(
            (hashes >> bit) & 1, shingle_offsets[:-1][has_shingles]
        )
    return 2 * votes - n_shingles[:, None]
