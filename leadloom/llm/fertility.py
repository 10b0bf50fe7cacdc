"""Tokenizer fertility metrics: how well the vocabularies of two public tokenizers fit a text."""

import base64
import re
from array import array
from collections.abc import Mapping
from itertools import chain
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from leadloom.llm.batches import (
    WordBatch,
    compute_in_slices,
    sizes_to_offsets,
    iter_text_chunks,
    split_by_mask,
    to_utf8_buffer,
)

FERTILITY_FIELDS = (
    "script string, n_tokens bigint, chars_per_token double, chars_per_byte_token double, "
    "byte_fallback_share double, token_entropy double, collision_entropy double"
)

# Unicode script names as used in regular expressions. Letters of unlisted scripts map to "Other".
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)

# Pre-tokenization pattern that the public byte-level tokenizers apply before BPE merges.
BYTE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The lookahead above overflows the tokenizer's stack on very long whitespace runs. It only ends a
# token before the last character of a run, so texts are pre-split at those positions instead.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_WHITESPACE_RE = re.compile(
    rf"(?<={_WHITESPACE_PATTERN})(?={_WHITESPACE_PATTERN}[\S\x1c-\x1f])"
)
_NO_LOOKAHEAD_SPLIT_PATTERN = BYTE_SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")

# Slice sizes: words converted to Python objects at once, and approximate tokens counted at once.
_SLICE_WORDS = 1 << 13
_SLICE_TOKENS = 1 << 17

# Lookup table for the final UTF-8 byte of each character that either tokenizer treats as a space.
_IS_SPACE_END_BYTE = np.isin(
    np.arange(256),
    [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace() or c == "▁"],
)
_SPACE_AFTER_WORD = b"(?s)(?<![%s]) (?=.)" % re.escape(
    bytes(np.flatnonzero(_IS_SPACE_END_BYTE).tolist())
)

_SCRIPT_NAMES = np.array(["Common", "Other", *SCRIPTS])


class FertilityMeter:
    """Computes metrics for batches of texts with a SentencePiece model and a byte-level rank file.

    * ``chars_per_token`` and ``chars_per_byte_token``: code points per token for each tokenizer
    * ``byte_fallback_share``: fraction of pieces that are non-whitespace byte-fallback pieces
    * ``token_entropy``: Shannon entropy of the pieces in bits, which grows with text length
    * ``collision_entropy``: negative log2 of the probability that two pieces are equal, which does
      not grow with text length

    No token spans the space after a word, so each distinct word in a batch is tokenized only once.
    All metrics are 0 for an empty text.
    """

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        whitespace_pieces = {f"<0x{byte:02X}>" for byte in whitespace.encode()}
        self._is_fallback = np.array(
            [
                self._pieces.is_byte(i)
                and self._pieces.id_to_piece(i) not in whitespace_pieces
                for i in range(len(self._pieces))
            ]
        )
        lines = map(bytes.split, byte_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bytes = tiktoken.Encoding(
            "bytes",
            pat_str=_NO_LOOKAHEAD_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def __call__(self, texts: pa.Array) -> Mapping[str, np.ndarray]:
        words = _split_after_words(texts)
        codes, unique_words = words.coded()
        pieces, byte_token_counts = self._tokenize(unique_words)
        n_tokens = words.totals(pieces.value_lengths().to_numpy()[codes])

        def compute_distribution_metrics(text_slice: slice) -> Mapping[str, np.ndarray]:
            tokens = pieces.take(
                codes[words.bounds[text_slice.start] : words.bounds[text_slice.stop]]
            )
            text_indices = np.repeat(
                np.arange(text_slice.stop - text_slice.start), n_tokens[text_slice]
            )
            flat_indices = (
                text_indices * len(self._pieces) + tokens.flatten().to_numpy()
            )
            return self._spread(
                *np.unique(flat_indices, return_counts=True), n_tokens[text_slice]
            )

        script_counts = _count_chars_by_script(words, codes, unique_words)
        metrics = _compute_fertility_metrics(
            texts, script_counts, n_tokens, words.totals(byte_token_counts[codes])
        )
        return metrics | compute_in_slices(
            compute_distribution_metrics, n_tokens, _SLICE_TOKENS
        )

    def measure_long(
        self, text: pa.Array, chunk_bytes: int
    ) -> Mapping[str, np.ndarray]:
        """Compute the same metrics for one long text, in chunks of ``chunk_bytes``."""
        piece_counts = 0
        n_byte_tokens = 0
        script_counts = 0
        for chunk in iter_text_chunks(text, chunk_bytes, _SPACE_AFTER_WORD):
            words = _split_after_words(chunk)
            codes, unique_words = words.coded()
            pieces, byte_token_counts = self._tokenize(unique_words)
            piece_counts += np.bincount(
                pieces.take(codes).flatten(), minlength=len(self._pieces)
            )
            n_byte_tokens += words.totals(byte_token_counts[codes])
            script_counts += _count_chars_by_script(words, codes, unique_words)
        piece_ids = np.flatnonzero(piece_counts)
        n_tokens = piece_counts.sum(keepdims=True)
        metrics = _compute_fertility_metrics(
            text, script_counts, n_tokens, n_byte_tokens
        )
        return metrics | self._spread(piece_ids, piece_counts[piece_ids], n_tokens)

    def _tokenize(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the SentencePiece ids and the byte-level token count of each word."""
        ids = array("i")
        lengths = array("i")
        byte_token_counts = array("i")
        for start in range(0, len(words), _SLICE_WORDS):
            word_strings = words.slice(start, _SLICE_WORDS).to_pylist()
            encoded = self._pieces.encode(word_strings, num_threads=1)
            ids.extend(chain.from_iterable(encoded))
            lengths.extend(map(len, encoded))
            byte_token_counts.extend(map(self._count_byte_tokens, word_strings))
        pieces = pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.asarray(lengths)), np.asarray(ids)
        )
        return pieces, np.asarray(byte_token_counts)

    def _spread(
        self, flat_indices: np.ndarray, counts: np.ndarray, n_tokens: np.ndarray
    ) -> dict:
        """Compute token distribution metrics from the count of each (text, piece) pair."""
        text_indices, piece_ids = np.divmod(flat_indices, len(self._pieces))
        frequencies = counts / n_tokens[text_indices]

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(n_tokens))

        n_pairs = n_tokens * (n_tokens - 1.0)
        n_equal_pairs = sum_by_text(counts * (counts - 1.0))
        return {
            "byte_fallback_share": sum_by_text(
                frequencies * self._is_fallback[piece_ids]
            ),
            "token_entropy": sum_by_text(-frequencies * np.log2(frequencies)),
            "collision_entropy": np.log2((n_pairs + 1) / (n_equal_pairs + 1)),
        }

    def _count_byte_tokens(self, word: str) -> int:
        word, encode = " " + word, self._bytes.encode_ordinary
        if word.isprintable() and "  " not in word:
            return len(encode(word))
        return sum(len(encode(part)) for part in _BEFORE_LAST_WHITESPACE_RE.split(word))


def _compute_fertility_metrics(
    texts: pa.Array,
    script_counts: np.ndarray,
    n_tokens: np.ndarray,
    n_byte_tokens: np.ndarray,
) -> dict[str, np.ndarray]:
    n_chars = pc.utf8_length(texts).to_numpy()
    return {
        "script": _SCRIPT_NAMES[script_counts.argmax(axis=1)],
        "n_tokens": n_tokens,
        "chars_per_token": n_chars / np.maximum(n_tokens, 1),
        "chars_per_byte_token": n_chars / np.maximum(n_byte_tokens, 1),
    }


def _split_after_words(texts: pa.Array) -> WordBatch:
    """Split at each space that follows a word, unless it is the last character of the text."""
    data, offsets = to_utf8_buffer(texts)
    space_indices = np.flatnonzero(data == ord(" "))
    word_mask = np.ones(len(data) + 1, bool)
    word_mask[space_indices] = _IS_SPACE_END_BYTE[data[space_indices - 1]]
    word_mask[offsets] = word_mask[offsets - 1] = True
    return split_by_mask(data, offsets, word_mask[:-1])


def _count_chars_by_script(
    words: WordBatch, codes: np.ndarray, unique_words: pa.Array
) -> np.ndarray:
    """Sum word lengths by text and script. The total for "Common" is always 0."""
    script_ids = np.zeros(len(unique_words), np.int64)
    for script_id, unicode_class in enumerate(["L", *SCRIPTS], 1):
        script_ids[
            np.asarray(
                pc.match_substring_regex(unique_words, rf"\p{{{unicode_class}}}")
            )
        ] = script_id
    lengths = pc.utf8_length(unique_words).to_numpy() * (script_ids > 0)
    shape = (len(words.counts()), len(_SCRIPT_NAMES))
    flat_indices = words.owners() * shape[1] + script_ids[codes]
    return np.bincount(flat_indices, lengths[codes], shape[0] * shape[1]).reshape(shape)
