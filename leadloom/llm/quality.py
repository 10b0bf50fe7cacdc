"""Quality filtering based on tokenizer fertility.

For prose in a given language, a tokenizer trained on prose produces a similar number of tokens per
character and a similar token entropy. Markup, tables, encoded data and garbled text fall outside
this tolerance band. Bands are fitted on the whole corpus, per language and script.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    when,
)

from leadloom.llm.batches import (
    TextMetricFn,
    coverage_mask,
    expand_suffix_trees,
    compute_in_slices,
    compute_text_metrics,
    iter_text_chunks,
    with_long_text_fallback,
    split_words,
)
from leadloom.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    temp_column_name,
    expand_struct,
)
from leadloom.llm.fertility import FERTILITY_FIELDS, FertilityMeter
from leadloom.llm.vocabularies import BYTE_RANKS_FILE, PIECE_MODEL_FILE, read_vocabulary
from leadloom.sources.scratch import materialize

BASE_FIELDS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WIDTH = 5

# Metrics that have a fitted band, mapped to the band's minimum half-width around the median.
MIN_BAND_HALF_WIDTH = {
    "chars_per_token": 0.5,
    "chars_per_byte_token": 0.5,
    "byte_fallback_share": 0.1,
    "collision_entropy": 0.75,
}

# Texts in a larger slice share more words, which reduces tokenization work. The base counts do not
# benefit and need many times the input size in memory, so they use smaller chunks.
_SLICE_BYTES = 8 << 20
_PART_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds for :func:`apply_quality_rules`."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # Fixed limits that hold for prose in any script.
    max_chars_per_token: float = 8.0
    min_token_entropy: float = 2.5
    # Scripts covered by the vocabularies. The next two limits apply only to these.
    covered_scripts: tuple[str, ...] = ("Common", "Latin", "Cyrillic")
    min_chars_per_token: float = 1.2
    max_fallback_share: float = 0.3
    # Band half-width, in interquartile ranges from the median.
    spreads: float = 3.0
    # Weight of the script-level prior in a language's band, as an equivalent number of documents.
    script_weight: float = 5.0
    # Short texts are noisier: at this many tokens, a band is widened by a factor of sqrt(2).
    noisy_tokens: int = 300


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    piece_model_file: str | None = None,
    byte_ranks_file: str | None = None,
) -> DataFrame:
    """Add the metrics from :func:`measure_quality` and the results of :func:`evaluate_quality`.

    ``docs`` must have a ``lang`` column. A null language is treated as its own group.
    Null or empty texts get 0 for all metrics and fail the base rules. Rows are deduplicated before
    fitting the bands. Band boundaries and limits are inclusive.
    """
    key = document_key("lang")
    keyed_df = docs.select(key.alias(DOCUMENT_KEY), "lang", "text")
    metrics_df = measure_quality(keyed_df, piece_model_file, byte_ranks_file).drop(
        "text"
    )
    metrics_df = materialize(metrics_df.distinct())
    evaluated_df = evaluate_quality(
        metrics_df, materialize(fit_quality_bands(metrics_df, rules)), rules
    )
    return join_results(docs, evaluated_df.drop("lang"), key)


def measure_quality(
    docs: DataFrame,
    piece_model_file: str | None = None,
    byte_ranks_file: str | None = None,
) -> DataFrame:
    """Add the :class:`FertilityMeter` metrics and the following counts, without a shuffle:

    * ``n_words`` and ``word_chars``: number of words and their total length in code points
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by 5-word windows that occur more than once in the text
    """
    models = (
        read_vocabulary(piece_model_file, PIECE_MODEL_FILE),
        read_vocabulary(byte_ranks_file, BYTE_RANKS_FILE),
    )
    schema = f"{BASE_FIELDS}, {FERTILITY_FIELDS}"
    return expand_struct(
        docs,
        compute_text_metrics(partial(quality_meter, *models), schema, _SLICE_BYTES),
    )


def fit_quality_bands(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each metric's median and band half-width (``reach``) per ``lang`` and ``script``.

    A band is a weighted mean of the language-level and script-level bands, so languages with few
    documents shrink toward the pooled estimate. The band also widens by the resulting shift in the
    median, so a language is not rejected just for differing from the others.
    """
    valid_df = metrics_df.where(~_fails_base_rules(rules))

    def compute_quartiles(name: str) -> Column:
        # Rounding keeps cardinality low, so exact quartiles need only a small histogram per task.
        quartiles = (
            percentile(F.round(m, 2), [0.25, 0.5, 0.75]).alias(m)
            for m in MIN_BAND_HALF_WIDTH
        )
        return struct(*quartiles).alias(name)

    def compute_band(metric: str) -> Column:
        per_lang = col("own")[metric]
        pooled = col("pooled")[metric]
        shrinkage = rules.script_weight / (rules.script_weight + col("n_documents"))
        q1, median, q3 = (
            per_lang[n] + shrinkage * (pooled[n] - per_lang[n]) for n in range(3)
        )
        half_width = greatest(
            rules.spreads * (q3 - q1), lit(MIN_BAND_HALF_WIDTH[metric])
        )
        half_width += F.abs(median - per_lang[1])
        return struct(median.alias("median"), half_width.alias("reach")).alias(metric)

    return (
        valid_df.groupBy("lang", "script")
        .agg(count("*").alias("n_documents"), compute_quartiles("own"))
        .join(valid_df.groupBy("script").agg(compute_quartiles("pooled")), "script")
        .select(
            "lang", "script", "n_documents", *map(compute_band, MIN_BAND_HALF_WIDTH)
        )
    )


def evaluate_quality(
    metrics_df: DataFrame, bands: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``rejected_for`` (the out-of-bounds metrics) and ``kept``.

    If ``bands`` has no row for a language and script, only the fixed limits in ``rules`` apply.
    """
    temp_column = temp_column_name(metrics_df)
    join_key = struct("lang", "script")
    bands = bands.select(
        join_key.alias(DOCUMENT_KEY),
        struct(*MIN_BAND_HALF_WIDTH).alias(f"{temp_column}_band"),
    )
    band = col(f"{temp_column}_band")
    noise_factor = sqrt(1 + rules.noisy_tokens / greatest("n_tokens", lit(1)))
    violations = {
        metric: [
            F.abs(col(metric) - band[metric].median) > band[metric].reach * noise_factor
        ]
        for metric in MIN_BAND_HALF_WIDTH
    }
    is_covered = col("script").isin(*rules.covered_scripts)
    chars_per_token = col("chars_per_token")
    fallback_share = col("byte_fallback_share")
    violations["chars_per_token"].append(chars_per_token > rules.max_chars_per_token)
    violations["chars_per_token"].append(
        is_covered & (chars_per_token < rules.min_chars_per_token)
    )
    violations["byte_fallback_share"].append(
        is_covered & (fallback_share > rules.max_fallback_share)
    )
    violations["token_entropy"] = [col("token_entropy") < rules.min_token_entropy]
    reasons = [
        when(reduce(operator.or_, conditions), metric)
        for metric, conditions in violations.items()
    ]
    return (
        join_results(metrics_df, bands, join_key)
        .withColumn("base_failed", _fails_base_rules(rules))
        .withColumn("rejected_for", array_compact(array(*reasons)))
        .withColumn("kept", ~col("base_failed") & (size("rejected_for") == 0))
        .drop(band)
    )


def quality_meter(
    piece_model: bytes, byte_ranks: bytes, part_bytes: int = _PART_BYTES
) -> TextMetricFn:
    """Build the executor-side metric function. Long texts are read in chunks of ``part_bytes``."""
    fertility_meter = FertilityMeter(piece_model, byte_ranks)

    def measure_batch(texts: pa.Array) -> Mapping[str, np.ndarray]:
        sizes = pc.binary_length(texts).to_numpy()
        counts = compute_in_slices(
            lambda text_slice: _compute_base_counts(texts[text_slice]),
            sizes,
            part_bytes,
        )
        return {**counts, **fertility_meter(texts)}

    def measure_long_text(text: pa.Array) -> Mapping[str, np.ndarray]:
        return {
            **_compute_long_text_counts(text, part_bytes),
            **fertility_meter.measure_long(text, part_bytes),
        }

    return with_long_text_fallback(measure_batch, measure_long_text, part_bytes)


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | is_repetitive


def _compute_base_counts(texts: pa.Array) -> Mapping[str, np.ndarray]:
    words = split_words(texts)
    starts = words.window_starts(REPEAT_WIDTH)
    repeat_starts, _ = expand_suffix_trees(
        words.coded()[0], starts, words.owners()[starts], REPEAT_WIDTH
    )
    return {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(words.values).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": _count_dup_lines(texts),
        "n_repeat_words": words.totals(
            coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WIDTH, len(words.values)
            )
        ),
    }


def _compute_long_text_counts(
    text: pa.Array, part_bytes: int
) -> Mapping[str, np.ndarray]:
    codes, word_chars = _dictionary_encode_words(text, part_bytes)
    is_repeat_word = np.zeros(len(codes), bool)
    is_repeat_start = _find_repeated_windows(codes, max(part_bytes // 2, 1))
    for offset in range(REPEAT_WIDTH):
        is_repeat_word[offset : offset + len(is_repeat_start)] |= is_repeat_start
    return {
        "n_words": [len(codes)],
        "word_chars": [word_chars],
        "n_symbols": pc.count_substring_regex(text, SYMBOL_PATTERN),
        "n_dup_lines": _count_dup_lines(text),
        "n_repeat_words": [is_repeat_word.sum()],
    }


def _dictionary_encode_words(text: pa.Array, part_bytes: int) -> tuple[np.ndarray, int]:
    """Return the dictionary code of each word in one text, and the words' total code points."""
    words = pa.chunked_array(
        split_words(chunk).values for chunk in iter_text_chunks(text, part_bytes)
    )
    word_chars = sum(
        pc.sum(pc.utf8_length(chunk), min_count=0).as_py() for chunk in words.chunks
    )
    codes = (chunk.indices for chunk in words.dictionary_encode().chunks)
    return pa.chunked_array(codes, pa.int32()).to_numpy(), word_chars


def _find_repeated_windows(codes: np.ndarray, batch_size: int) -> np.ndarray:
    """Return a mask of the repeated windows in one text, comparing about ``batch_size`` at a time.

    The first pass deduplicates within contiguous batches. The second compares the remaining
    representatives within each hash bucket.
    """
    n_windows = max(len(codes) - REPEAT_WIDTH + 1, 0)
    is_repeated = np.zeros(n_windows, bool)
    batch_starts = range(0, n_windows, batch_size)
    bucket_ids = np.zeros(n_windows, np.int32)
    for offset in range(REPEAT_WIDTH):
        bucket_ids *= 1_000_003
        bucket_ids += codes[offset : offset + n_windows]
    bucket_ids %= max(len(batch_starts), 1)

    def mark_duplicates(starts: np.ndarray) -> None:
        starts, nodes = expand_suffix_trees(
            codes, starts, np.zeros(len(starts)), REPEAT_WIDTH
        )
        is_repeated[starts] = True
        bucket_ids[np.delete(starts, np.unique(nodes, return_index=True)[1])] = -1

    for batch_start in batch_starts:
        mark_duplicates(
            np.arange(batch_start, min(batch_start + batch_size, n_windows))
        )
    for bucket_id in range(len(batch_starts)):
        mark_duplicates(np.flatnonzero(bucket_ids == bucket_id))
    return is_repeated


def _count_dup_lines(texts: pa.Array) -> list[int]:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in encoded_texts
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]
