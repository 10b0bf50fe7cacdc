"""Tokenize Arrow text batches on executors without creating a Python object per word."""

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from string import whitespace
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TextMetricFn = Callable[[pa.Array], Mapping[str, Any]]

SLICE_BYTES = 2 << 20

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(whitespace.encode()))


class WordBatch(NamedTuple):
    """The words of a batch of texts, flattened into one array."""

    values: pa.Array
    bounds: np.ndarray  # the words of text i are values[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # byte offset of each word in the concatenated texts

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def compute_text_metrics(
    metric_fn_factory: Callable[[], TextMetricFn],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a ``schema_ddl`` struct for each ``text``, using a function built once per task.

    The function receives no nulls, and about ``slice_bytes`` of complete texts per call. This
    bounds its memory usage regardless of the session's Arrow batch size, unless a single text is
    larger; see :func:`with_long_text_fallback`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        metric_fn = metric_fn_factory()
        for texts in batches:
            texts = texts.cast(pa.large_string()).fill_null("")
            for start, end in slice_by_size(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                metrics = metric_fn(texts[start:end])
                columns = [
                    pa.array(metrics[field.name]).cast(field.type)
                    for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    return metrics_udf(col("text").cast("string"))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose size exceeds ``limit`` by at most the last item."""
    slice_starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)[
        1
    ]
    return pairwise([*slice_starts.tolist(), len(sizes)])


def compute_in_slices(
    metric_fn: Callable[[slice], Mapping[str, Any]], sizes: np.ndarray, limit: int
) -> dict[str, np.ndarray]:
    """Apply ``metric_fn`` to each range from :func:`slice_by_size` and concatenate the results."""
    parts = [
        metric_fn(slice(*bounds))
        for bounds in list(slice_by_size(sizes, limit)) or [(0, 0)]
    ]
    return _concat_results(parts)


def with_long_text_fallback(
    default_fn: TextMetricFn, fallback_fn: TextMetricFn, limit: int
) -> TextMetricFn:
    """Route texts over ``limit`` bytes, one at a time, to the lower-memory ``fallback_fn``."""

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        is_long = pc.binary_length(texts).to_numpy() > limit
        bounds = np.unique(
            [0, *np.flatnonzero(is_long), *np.flatnonzero(is_long) + 1, len(texts)]
        )
        return _concat_results(
            [
                (fallback_fn if is_long[a] else default_fn)(texts[a:b])
                for a, b in pairwise(bounds)
            ]
        )

    return compute_metrics


def iter_text_chunks(
    text: pa.Array, limit: int, separator: bytes = rb"\s"
) -> Iterator[pa.Array]:
    """Chunk a single-text array, splitting at the first ``separator`` after every ``limit`` bytes."""
    data, _ = to_utf8_buffer(text)
    pattern, start = re.compile(separator), 0
    while match := pattern.search(data.data, start + limit):
        yield from_utf8_buffer(
            data[start : match.start()], np.array([0, match.start() - start])
        )
        start = match.end()
    yield from_utf8_buffer(data[start:], np.array([0, len(data) - start]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_buffer`."""
    buffers = map(pa.py_buffer, (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array, is_word_byte: np.ndarray = _IS_WORD_BYTE) -> WordBatch:
    """Split on bytes that are false in the ``is_word_byte`` table (ASCII whitespace by default)."""
    data, offsets = to_utf8_buffer(texts)
    return split_by_mask(data, offsets, is_word_byte[data])


def split_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordBatch:
    """Extract each run of bytes selected by ``word_mask`` as a word, never spanning two texts."""
    continues_word = np.concatenate([[False], word_mask[1:] & word_mask[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    values = from_utf8_buffer(data[word_mask], sizes_to_offsets(ends - starts))
    return WordBatch(values, np.searchsorted(starts, offsets), starts)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``length`` positions covered by at least one ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def expand_suffix_trees(
    codes: np.ndarray, starts: np.ndarray, roots: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build suffix trees top-down and return the suffixes under internal nodes at ``depth``.

    The suffix of ``codes`` at ``starts[i]`` belongs to the tree rooted at ``roots[i]``. Each level
    splits every node by the next word of its suffixes. A node with a single suffix is a leaf and is
    pruned. Returns the remaining start positions and their node ids.
    """
    nodes = roots.astype(np.int64)
    vocab_size = int(codes.max(initial=0)) + 1
    for level in range(depth):
        nodes = pd.factorize(nodes * vocab_size + codes[starts + level])[0]
        is_internal = np.bincount(nodes)[nodes] > 1
        starts = starts[is_internal]
        nodes = nodes[is_internal]
    return starts, nodes


def _concat_results(parts: list[Mapping[str, Any]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
