from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from leadloom import InputError
from leadloom.llm import queries
from leadloom.llm.token_counts import PieceCounter, count_tokens, get_piece_scores
from leadloom.llm.vocabularies import (
    TOKENIZER_DIR_ENV_VAR,
    PIECE_MODEL_FILE,
    read_vocabulary,
)
from tests import plain
from tests.llm import corpus


def build_reference_unigram(scores, byte_fallback):
    """Build a ``tokenizers`` Unigram model from the given piece scores."""
    min_score = min(scores.values())
    byte_pieces = (
        [(f"<0x{byte:02X}>", min_score) for byte in range(256)] if byte_fallback else []
    )
    return Unigram(
        [("<unk>", min_score), *byte_pieces, *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def count(tokenizer):
    model = build_reference_unigram(get_piece_scores(tokenizer), byte_fallback=True)
    return lambda text: len(model.tokenize(tokenizer.normalize(text or "")))


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("ab▁é", max_size=24),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, text, byte_fallback):
    expected = build_reference_unigram(scores, byte_fallback).tokenize(text)
    assert PieceCounter(scores, byte_fallback).count(text) == len(expected)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_edge_case_docs_are_counted_without_truncation(odd_docs, count):
    rows = corpus.collect_and_check_columns(count_tokens(odd_docs))
    expected = Counter((doc.doc_id, count(doc.text)) for doc in corpus.EDGE_CASE_DOCS)
    assert corpus.to_multiset(rows, "doc_id", "n_tokens") == expected
    assert (0, 0) in expected and (1, 0) in expected


def test_query_matches_unigram_counts_and_approximates_bpe(
    spark, sample_dir, sample, count, tokenizer
):
    counts = plain.rows(queries.token_counts(spark, sample_dir))
    assert counts == sorted((doc.doc_id, count(doc.text)) for doc in sample)
    bpe_total = sum(map(len, tokenizer.encode([doc.text for doc in sample])))
    assert sum(n for _, n in counts) == pytest.approx(bpe_total, rel=0.05)


def test_empty_input(no_docs):
    assert count_tokens(no_docs).select("n_tokens").collect() == []


def test_missing_vocabulary_error_names_env_var(no_docs, monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(InputError, match=TOKENIZER_DIR_ENV_VAR):
        count_tokens(no_docs)
