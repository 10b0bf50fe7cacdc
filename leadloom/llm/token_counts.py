"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi recurrence
then tracks only two values per position, the best score and its piece count, so no lattice,
backtracking or token list is needed.
"""

import heapq
import math
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leadloom.llm.batches import TextMetricFn, compute_text_metrics
from leadloom.llm.documents import expand_struct
from leadloom.llm.vocabularies import PIECE_MODEL_FILE, read_vocabulary

# SentencePiece's whitespace marker, and the unknown-character penalty below the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best unigram segmentation of each text.

    ``model_file`` is a SentencePiece model that supplies the normalization, pieces and byte fallback
    setting. See :func:`get_piece_scores` for how pieces are scored. BOS and EOS tokens are not
    counted, and special token names are treated as plain text. Null or empty text has 0 tokens.
    Rows are processed independently, so no shuffle is needed.
    """
    model = read_vocabulary(model_file, PIECE_MODEL_FILE)
    return expand_struct(
        docs,
        compute_text_metrics(partial(_make_token_counter, model), "n_tokens bigint"),
    )


def get_piece_scores(tokenizer: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each non-special piece in the model.

    Unigram models store these directly. BPE models store integer merge ranks instead, so their
    pieces are scored by applying Zipf's law to the rank, quantized to 1/16 so that sums are exact.
    The resulting counts are those of a unigram tokenizer over these pieces, not of the BPE merges.
    """
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
        tokenizer.is_byte,
    )
    ids = [
        i
        for i in range(len(tokenizer))
        if not any(check(i) for check in special_checks)
    ]
    scores = [tokenizer.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [
            -round(16 * math.log(rank * harmonic)) / 16
            for rank in range(1, len(ids) + 1)
        ]
    return dict(zip(tokenizer.id_to_piece(ids), scores, strict=True))


class PieceCounter:
    """Counts pieces in normalized text, following the rules of the public unigram tokenizers.

    Ties go to the path whose last piece starts earliest. With ``byte_fallback``, an unknown
    character counts as one token per UTF-8 byte. Otherwise, a run of them counts as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, each word can be segmented independently.
        split_by_word = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._parts = re.compile(
            f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if split_by_word else "(?s).+"
        )
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of pieces in the best segmentation of ``text``."""
        return sum(
            (
                self._remembered(part)
                if len(part) <= _MAX_CACHED_WORD_LENGTH
                else self._viterbi(part)
            )
            for part in self._parts.findall(text)
        )

    def _viterbi(self, part: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(part)
        piece_counts = [0] * len(best_scores)
        last_unknown_end = -1
        # Matches are ordered by end position, longest first, so only a strictly higher score wins.
        for last_index, (length, score, n_tokens) in self._matches(part):
            end = last_index + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = int(start != last_unknown_end)
                    last_unknown_end = end
                best_scores[end] = best_scores[start] + score
                piece_counts[end] = piece_counts[start] + n_tokens
        return piece_counts[-1]

    def _matches(
        self, part: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        known_matches = self._automaton.iter(part)
        if self._characters.issuperset(part):
            return known_matches
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for index, char in enumerate(part)
            if char not in self._characters
        )
        return heapq.merge(known_matches, unknown_matches, key=itemgetter(0))


def _make_token_counter(model: bytes) -> TextMetricFn:
    tokenizer = SentencePieceProcessor(model_proto=model)
    byte_fallback = tokenizer.is_byte(tokenizer.piece_to_id("<0x00>"))
    counter = PieceCounter(get_piece_scores(tokenizer), byte_fallback)
    return lambda texts: {
        "n_tokens": [
            counter.count(tokenizer.normalize(text)) for text in texts.to_pylist()
        ]
    }
