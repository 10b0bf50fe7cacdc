"""Exact substring deduplication: remove passages that appear in an earlier document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
)

from leadloom.errors import InputError
from leadloom.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    sizes_to_offsets,
    split_words,
    from_utf8_buffer,
    to_utf8_buffer,
)
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    expand_struct,
)
from leadloom.llm.sieve import find_shared_passages
from leadloom.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    coalesce_spans,
    total_span_length,
)
from leadloom.llm.suffix_trees import GROUP_WORDS, find_maximal_repeats
from leadloom.sources.scratch import materialize, releasing_shuffles

# The first pass finds overlap between documents, and the second between the distinct passages.
_PREFILTER_PASSES = 2


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words also found under a smaller ``doc_id``.

    Words are matched exactly against the original input, ignoring the whitespace between them. Each
    removed word's trailing whitespace is removed too; all other text is unchanged. Adds ``n_words``
    (the count before removal), ``repeats`` (see :func:`find_repeats`), ``removed_words`` (the union
    of those spans) and ``n_removed`` (its total length).

    Repeats within one document are kept. So are repeats between rows with equal IDs, including null
    IDs, since neither is smaller. Null text stays null and has zero words.
    """
    with releasing_shuffles(docs.sparkSession):
        repeats = materialize(find_repeats(docs, min_words, group_words))
        repeats_agg = (
            sort_array(collect_list(struct("start", "end")))
            .cast(SPANS_SCHEMA)
            .alias("repeats")
        )
        merged = merge_spans(repeats, DOCUMENT_KEY, "removed_words")
        removed_spans = materialize(
            repeats.groupBy(DOCUMENT_KEY).agg(repeats_agg).join(merged, DOCUMENT_KEY)
        )
    with_spans = (
        join_results(docs, removed_spans, document_key())
        .withColumns(
            {name: coalesce_spans(name) for name in ("repeats", "removed_words")}
        )
        .withColumn("n_removed", total_span_length("removed_words"))
    )
    return expand_struct(with_spans, _remove_word_spans(col("removed_words")))


def find_repeats(
    docs: DataFrame,
    min_words: int = 13,
    group_words: int = GROUP_WORDS,
    prefilter_passes: int = _PREFILTER_PASSES,
) -> DataFrame:
    """Return each document's maximal repeats as ``(document, start, end)`` word offsets.

    A maximal repeat is a span of at least ``min_words`` that occurs in full in a document with a
    smaller ID, and that cannot be extended on either side and still match any such document. Repeats
    may overlap. Passages are deduplicated first, so the suffix trees process each only once.
    """
    if min_words < 1:
        raise InputError("min_words must be at least 1")
    occurrences = materialize(find_shared_passages(docs, min_words))
    passages = occurrences.groupBy("passage").agg(
        F.min(f"{DOCUMENT_KEY}.id").alias("first_id")
    )
    passages = materialize(
        passages.withColumn("passage_id", monotonically_increasing_id())
    )
    if prefilter_passes > 1:
        passage_docs = passages.selectExpr(
            "passage_id", "first_id AS doc_id", "passage AS text"
        )
        passage_repeats = find_repeats(
            passage_docs, min_words, group_words, prefilter_passes - 1
        )
        passage_repeats = passage_repeats.join(
            passage_docs.select("passage_id", document_key().alias(DOCUMENT_KEY)),
            DOCUMENT_KEY,
        )
    else:
        passage_repeats = find_maximal_repeats(passages, min_words, group_words)

    digest = unhex(sha2("passage", 256)).alias("digest")
    length = size(split("passage", " ")).cast("bigint").alias("length")
    spans = passage_repeats.groupBy("passage_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    passage_metadata = passages.select("passage_id", "first_id", digest, length)
    repeat_spans_expr = (
        f"if({DOCUMENT_KEY}.id > first_id, array((0L AS start, length AS end)), spans)"
    )
    return (
        occurrences.select(DOCUMENT_KEY, "start", digest)
        .join(materialize(passage_metadata.join(spans, "passage_id", "left")), "digest")
        .withColumn("span", expr(f"explode({repeat_spans_expr})"))
        .selectExpr(
            DOCUMENT_KEY, "start + span.start AS start", "start + span.end AS end"
        )
    )


def _remove_word_spans(spans: Column) -> Column:
    """Return a struct of ``text`` with the word spans removed and the original ``n_words``."""

    @arrow_udf("text string, n_words bigint")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for start, end in slice_by_size(sizes, SLICE_BYTES):
                yield _remove_spans_from_batch(texts[start:end], batch_spans[start:end])

    return remove_spans_udf("text", spans)


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_utf8_buffer(texts)
    n_spans = spans.value_lengths().to_numpy()
    doc_indices, spans = np.repeat(np.arange(len(texts)), n_spans), spans.flatten()
    word_offsets = np.append(words.starts, len(data))
    starts, ends = (
        np.minimum(
            word_offsets[words.bounds[doc_indices] + spans.field(field).to_numpy()],
            offsets[doc_indices + 1],
        )
        for field in ("start", "end")
    )
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    offsets = offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(n_spans)]
    deduped_texts = pc.if_else(
        texts.is_valid(),
        from_utf8_buffer(retained_bytes, offsets).cast(pa.string()),
        None,
    )
    return pa.StructArray.from_arrays(
        [deduped_texts, words.counts()], ["text", "n_words"]
    )
