"""Token-set similarity score used for all fuzzy matching.

Each text is reduced to a sorted token set, then rebuilt as the tokens shared by both texts followed
by its remaining tokens. The score is the highest pairwise similarity among the intersection and the
two rebuilt strings, where similarity is ``200 * LCS length / combined length``. Word order and
punctuation are therefore ignored, and a text whose tokens are a subset of the other's scores 100.

Spark has no longest common subsequence (LCS) function, so the score is computed in an Arrow UDF.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

_WORD_BITS = 64
_ASCII_CODES = 128


def token_set_score(left: Column | str, right: Column | str) -> Column:
    """Score two text columns from 0 to 100. Returns 0 if either side is null or has no tokens."""
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from
    # evaluating it twice: once in a filter on the score and once in the projection.
    return arrow_udf(score_batch, IntegerType()).asNondeterministic()(left, right)


def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute token-set scores for a batch of pairs, rounded half to even."""
    shared_tokens, left_only, right_only = _split_token_sets(left, right)
    shared_len, left_len, right_len = (
        _byte_lengths(part) for part in (shared_tokens, left_only, right_only)
    )
    # Both rebuilt strings start with the shared tokens and a space, so only the suffixes differ.
    prefix_len = shared_len + (shared_len > 0)
    shorter_len = np.where(
        np.minimum(left_len, right_len) > 0,
        prefix_len + np.minimum(left_len, right_len),
        shared_len,
    )
    shared_score = 200 * shared_len / np.maximum(shared_len + shorter_len, 1)
    lcs_len = prefix_len + _lcs_lengths(left_only, right_only)
    full_score = 200 * lcs_len / np.maximum(2 * prefix_len + left_len + right_len, 1)
    return pa.array(np.rint(np.maximum(shared_score, full_score)).astype(np.int32))


def _split_token_sets(
    left: pa.Array, right: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each pair's shared, left-only and right-only tokens, sorted and space-joined."""
    texts = (
        pa.concat_arrays([left, right])
        .cast(pa.string())
        .fill_null("")
        .dictionary_encode()
    )
    ascii_texts = pc.ascii_lower(
        pc.replace_substring_regex(texts.dictionary, r"[^\x00-\x7F]+", "")
    )
    tokens = pc.split_pattern(
        pc.replace_substring_regex(ascii_texts, r"[^\w ]+", " "), " "
    )
    vocabulary = tokens.values.unique().sort()
    vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
    token_ids = pa.ListArray.from_arrays(
        tokens.offsets, pc.index_in(tokens.values, vocabulary)
    )
    n_pairs, n_tokens = len(left), len(vocabulary) + 1

    # Encode each (pair, token) as one integer key to vectorize set operations across the batch.
    def encode_token_sets(text_indices: pa.Array) -> np.ndarray:
        lists = token_ids.take(text_indices)
        keys = pc.add(
            pc.multiply(pc.list_parent_indices(lists), n_tokens), lists.flatten()
        )
        sorted_keys = np.sort(keys.drop_null().to_numpy())
        return sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]

    def decode_tokens(keys: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(keys, np.arange(n_pairs + 1) * n_tokens).astype(
            np.int32
        )
        lists = pa.ListArray.from_arrays(offsets, vocabulary.take(keys % n_tokens))
        return pc.binary_join(lists, " ")

    a = encode_token_sets(texts.indices[:n_pairs])
    b = encode_token_sets(texts.indices[n_pairs:])
    a_shared, b_shared = (
        np.isin(x, y, assume_unique=True) for x, y in ((a, b), (b, a))
    )
    return (
        decode_tokens(a[a_shared]),
        decode_tokens(a[~a_shared]),
        decode_tokens(b[~b_shared]),
    )


def _lcs_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute LCS lengths for a batch with the bit-vector algorithm of Crochemore et al. (2001).

    Each character of the shorter text maps to one bit, and the number of cleared bits is the LCS
    length. The bits are split into 64-bit *lanes*. Each lane lags the previous one by one character
    because it needs that lane's carry, so all lanes of all pairs can advance in the same step.
    """
    should_swap = pa.array(_byte_lengths(left) > _byte_lengths(right))
    left, right = pc.if_else(should_swap, right, left), pc.if_else(
        should_swap, left, right
    )
    n_lanes = -(-_byte_lengths(left) // _WORD_BITS)
    pair_ids = np.repeat(np.arange(len(left)), n_lanes)
    lane_offsets = np.arange(len(pair_ids)) - _starts(n_lanes)[pair_ids]

    masks = np.zeros((_ASCII_CODES, len(pair_ids)), np.uint64)
    characters = islice(
        _iter_chars_by_position(left, pair_ids, _WORD_BITS * lane_offsets), _WORD_BITS
    )
    for bit, (lanes, codes) in enumerate(characters):
        masks[codes, lanes] |= np.uint64(1 << bit)

    states = ~np.zeros(len(pair_ids), np.uint64)
    carries = np.zeros(len(pair_ids) + 1, np.uint64)
    next_lanes = np.where(
        lane_offsets + 1 < n_lanes[pair_ids],
        np.arange(len(pair_ids)) + 1,
        len(pair_ids),
    )
    for lanes, codes in _iter_chars_by_position(right, pair_ids, -lane_offsets):
        state = states[lanes]
        matched = state & masks[codes, lanes]
        total = state + matched + carries[lanes]
        carries[next_lanes[lanes]] = (matched | (state & ~total)) >> np.uint64(
            _WORD_BITS - 1
        )
        states[lanes] = total | (state ^ matched)
    return np.bincount(pair_ids, np.bitwise_count(~states), len(left))


def _iter_chars_by_position(
    texts: pa.Array, rows: np.ndarray, start_positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the texts at ``rows`` in lockstep, beginning at ``start_positions``.

    Each step yields the indices into ``rows`` that still have characters left, and their character
    codes. Negative positions yield code zero, which never occurs in a token.
    """
    lengths = _byte_lengths(texts)
    starts = _starts(lengths)[rows] + start_positions
    n_steps = lengths[rows] - start_positions
    codes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    active = np.arange(len(rows))
    for step in range(n_steps.max(initial=0)):
        active = active[n_steps[active] > step]
        yield active, codes[starts[active] + step] * (start_positions[active] >= -step)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)
