"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    btrim,
    col,
    count,
    flatten,
    inline,
    lit,
    md5,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from leadloom.errors import InputError
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    temp_column_name,
)
from leadloom.llm.spans import merge_spans, coalesce_spans, total_span_length
from leadloom.sources.scratch import materialize


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Cut from ``text`` every window of ``width`` consecutive lines but its first occurrence.

    Lines end at ``\\n`` and are compared without the white space around them. Windows overlap and
    skip blank lines, which go only when they lie inside a removed window. The first occurrence is
    the one with the smallest ``doc_id`` and then the earliest line, so a document can also repeat
    itself. Windows are judged on the input, not on what is left.

    Adds ``n_lines``, ``n_removed`` and ``removed_lines``, the merged spans of line numbers. A text
    with fewer than ``width`` lines stays as it is; a null or empty one does too, and has 0 lines.
    Rows that repeat both id and text are one document, so neither is cut for the other. Of
    different texts with one id, that with the smaller digest in its document key counts as the
    earlier.
    """
    if width < 1:
        raise InputError("width must be at least 1")
    windows = materialize(_hash_line_windows(docs, width))
    place = struct(DOCUMENT_KEY, "start")
    # A hot window leaves each task as one row here, and is split by adaptive execution below.
    firsts = materialize(
        windows.groupBy("hash")
        .agg(F.min(place).alias("first"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = windows.join(firsts, "hash").where(place != col("first"))
    # The spans grow with the corpus, so they are never broadcast, however well they compress.
    removed = merge_spans(
        later.select(DOCUMENT_KEY, "start", "end"), DOCUMENT_KEY, "removed_lines"
    ).hint("merge")

    name = temp_column_name(docs)
    lines, spans = col(name), col("removed_lines")
    return (
        join_results(docs, removed, document_key())
        .withColumns(
            {
                name: split("text", "\n"),
                "removed_lines": coalesce_spans("removed_lines"),
            }
        )
        .withColumns(
            {
                "text": array_join(_exclude_spans(lines, spans), "\n"),
                "n_lines": when(col("text") != "", size(lines))
                .otherwise(0)
                .cast("bigint"),
                "n_removed": total_span_length(spans),
            }
        )
        .drop(name)
    )


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """The 128-bit ``hash`` of every window, with the span of lines that it covers."""
    numbered = transform(
        split("text", "\n"),
        lambda line, at: struct(
            at.alias("at"), btrim(line, lit(whitespace)).alias("line")
        ),
    )
    filled = F.filter(numbered, lambda entry: entry.line != "")
    lines = col("lines")

    def window(first: Column) -> Column:
        content = array_join(F.slice(lines, first + 1, width).line, "\n")
        return struct(
            unhex(md5(content)).alias("hash"),
            lines[first].at.alias("start"),
            (lines[first + width - 1].at + 1).alias("end"),
        )

    starts = when(size(lines) >= width, sequence(lit(0), size(lines) - width))
    keyed = docs.select(document_key().alias(DOCUMENT_KEY), filled.alias("lines"))
    return keyed.select(DOCUMENT_KEY, inline(transform(starts, window)))


def _exclude_spans(items: Column, spans: Column) -> Column:
    """The items before, between and after some merged spans."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, size(items))
    return flatten(
        zip_with(starts, ends, lambda at, end: F.slice(items, at + 1, end - at))
    )
