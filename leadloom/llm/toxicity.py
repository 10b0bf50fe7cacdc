"""Score document toxicity using ordinal regression on term counts."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from leadloom.errors import InputError
from leadloom.llm.batches import (
    WordBatch,
    compute_text_metrics,
    sizes_to_offsets,
    split_words,
)
from leadloom.llm.documents import broadcast_if_small, expand_struct
from leadloom.llm.ordinal import (
    SparseFeatures,
    exceedance_probabilities,
    fit_ordinal,
    log_loss,
)
from leadloom.sources.scratch import materialize

MAX_EXAMPLES = 20_000

STEM_LENGTH = 4

# Minimum G statistic for a term to be selected as a feature. One in 200 unrelated terms reaches it
# by chance; the L1 penalty removes those.
MIN_EVIDENCE = 6.6

TERMS_PER_PASS = 1_000

# Fitting stops when a pass reduces the loss by less than this fraction.
_MIN_GAIN = 1e-3

# A term is abusive if one occurrence adds at least this much to the log odds of being flagged.
ABUSIVE_WEIGHT = 1.0

_IS_TERM_BYTE = np.isin(np.arange(256), list((ascii_letters + digits).encode())) | (
    np.arange(256) > 127
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and ordered thresholds between ``grades``.

    A term that occurs ``n`` times adds ``log2(1 + n)`` times its weight to the text's score.
    """

    weights: Mapping[str, float]
    thresholds: Sequence[float]
    grades: Sequence[int]

    def predict(self, texts: pa.Array) -> Mapping[str, np.ndarray]:
        """Compute the :func:`score_toxicity` output columns for a batch of texts."""
        features = _vectorize_texts(
            texts, pa.array(list(self.weights), pa.large_string())
        )
        scores = features.scores(np.array(list(self.weights.values())), len(texts))
        exceedance = exceedance_probabilities(
            scores[:, None], np.array(self.thresholds)
        )
        toxic_probability = exceedance.max(axis=1, initial=0.0)
        return {
            "severity": self.grades[0] + exceedance @ np.diff(self.grades),
            "grade": np.array(self.grades)[(exceedance > 0.5).sum(axis=1)],
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > 0.5,
        }


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if the probability of exceeding the model's lowest grade is strictly greater
    than 0.5. Null or empty text scores the same as text with no known terms. Rows are scored
    independently, so no shuffle is needed.
    """
    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return expand_struct(docs, compute_text_metrics(lambda: model.predict, schema))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``terms`` and ``grade`` for up to ``max_examples`` documents, sampled by ID hash.

    ``labels`` has columns ``(doc_id, grade)``; rows with a null in either are ignored. A document
    with multiple labels gets the highest grade, and identical texts are deduplicated.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = labelled_docs.groupBy("text").agg(F.max("grade").alias("grade"))
    extracted = compute_text_metrics(lambda: _extract_terms, "terms array<string>")
    example_id = xxhash64("text").alias("example")
    return materialize(
        texts.select(example_id, "grade", extracted.terms.alias("terms"))
    )


def fit_severity_model(
    examples: DataFrame,
    grade_cutoffs: Sequence[int] = (),
    penalty: float = 0.5,
    terms_per_pass: int = TERMS_PER_PASS,
) -> SeverityModel:
    """Fit a model to the output of :func:`sample_training_examples`, with an L1 ``penalty``.

    Every term that is significantly more common in flagged examples is a feature, with no limit on
    their number. Term counts stay in Spark. Each pass collects up to ``terms_per_pass`` terms that
    would improve the fit, until convergence. With fewer than two distinct grades, the model never
    predicts toxic.

    For binary labels, ``grade_cutoffs`` derives finer grades: an initial fit identifies abusive
    terms, and a flagged example moves up one grade for each cutoff its abusive term count reaches.
    """
    if penalty <= 0 or terms_per_pass < 1:
        raise InputError("penalty and terms_per_pass must be positive")
    label_table = examples.select("example", "grade").toArrow().sort_by("example")
    labels = label_table["grade"].to_numpy()
    if len(set(labels)) < 2:
        return SeverityModel({}, [], labels[:1].tolist() or [0])

    is_flagged = labels > labels.min()
    candidate_terms = _select_discriminative_terms(
        examples, int(labels.min()), float(is_flagged.mean())
    )
    working_set = _WorkingSet(
        candidate_terms, label_table["example"].to_numpy(), terms_per_pass
    )
    if grade_cutoffs:
        is_abusive = working_set.fit(1 * is_flagged, penalty)[0] >= ABUSIVE_WEIGHT
        abusive_counts = working_set.counts().scores(is_abusive, len(labels))
        labels = labels + is_flagged * np.searchsorted(
            sorted(grade_cutoffs), abusive_counts, side="right"
        )
    grades, ranks = np.unique(labels, return_inverse=True)
    weights, thresholds = working_set.fit(ranks, penalty)
    term_weights = zip(working_set.terms(), weights.tolist(), strict=True)
    nonzero_weights = {term: weight for term, weight in term_weights if weight}
    return SeverityModel(nonzero_weights, thresholds.tolist(), grades.tolist())


class _WorkingSet:
    """The active subset of a materialized ``(term, uses)`` table, collected as the fit needs it.

    A zero weight is optimal for any term whose absolute loss gradient does not exceed the penalty.
    """

    def __init__(
        self, candidate_terms: DataFrame, example_ids: np.ndarray, terms_per_pass: int
    ):
        self._stored = candidate_terms
        self._examples = example_ids
        self._terms_per_pass = terms_per_pass
        self._held = candidate_terms.limit(0).toArrow()

    def terms(self) -> list[str]:
        return self._held["term"].to_pylist()

    def counts(self) -> SparseFeatures:
        return _build_count_matrix(self._held["uses"].combine_chunks(), self._examples)

    def fit(self, ranks: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted weights for :meth:`terms`, and the thresholds.

        Each pass drops zero-weight terms and warm-starts from the remaining weights.
        """
        initial_params, best_loss = None, np.inf
        while True:
            features = _log_scale_counts(self.counts())
            weights, thresholds = fit_ordinal(
                features, len(self._held), ranks, penalty, initial_params
            )
            loss, score_gradient, _ = log_loss(
                features.scores(weights, len(ranks)), thresholds, ranks
            )
            loss += penalty * np.abs(weights).sum()
            self._held, weights = self._held.filter(weights != 0), weights[weights != 0]
            if loss > best_loss * (1 - _MIN_GAIN):
                return weights, thresholds
            new_terms = self._steepest(score_gradient, penalty)
            self._held, best_loss = pa.concat_tables([self._held, new_terms]), loss
            initial_params = np.concatenate(
                [weights, np.zeros(len(new_terms)), thresholds]
            )

    def _steepest(self, score_gradient: np.ndarray, penalty: float) -> pa.Table:
        """Return the inactive terms whose gradient most exceeds the penalty, per column norm."""
        example_ids = self._examples
        active_terms = self._held["term"].combine_chunks()

        @arrow_udf("double")
        def score_terms(terms: pa.Array, term_counts: pa.Array) -> pa.Array:
            rows, columns, values = _log_scale_counts(
                _build_count_matrix(term_counts, example_ids)
            )
            excess = (
                np.abs(
                    np.bincount(
                        columns, score_gradient[rows] * values, len(term_counts)
                    )
                )
                - penalty
            )
            norms = np.sqrt(np.bincount(columns, values**2, len(term_counts)))
            return pc.if_else(pc.is_in(terms, active_terms), 0.0, excess / norms)

        candidates = self._stored.withColumn(
            "promise", score_terms.asNondeterministic()("term", "uses")
        )
        candidates = candidates.where("promise > 0").orderBy(desc("promise"), "term")
        return candidates.limit(self._terms_per_pass).drop("promise").toArrow()


def _build_count_matrix(
    term_counts: pa.Array, example_ids: np.ndarray
) -> SparseFeatures:
    """Build a sparse matrix with one column per list of ``(example, count)`` pairs."""
    entry_ids, counts = (field.to_numpy() for field in term_counts.flatten().flatten())
    columns = pc.list_parent_indices(term_counts).to_numpy()
    return SparseFeatures(np.searchsorted(example_ids, entry_ids), columns, counts)


def _log_scale_counts(counts: SparseFeatures) -> SparseFeatures:
    return counts._replace(values=np.log2(1 + counts.values))


def _select_discriminative_terms(
    examples: DataFrame, clean_grade: int, flagged_fraction: float
) -> DataFrame:
    """Select terms overrepresented in flagged examples, with per-example counts in ``uses``.

    Terms associated with clean text are excluded, so boilerplate cannot offset abusive terms.
    """

    def g_statistic_term(observed: Column, expected_fraction: float) -> Column:
        return zeroifnull(
            2 * observed * log(observed / (expected_fraction * count("*")))
        )

    is_flagged = col("grade") > clean_grade
    g_flagged = g_statistic_term(count_if(is_flagged), flagged_fraction)
    g_clean = g_statistic_term(count_if(~is_flagged), 1 - flagged_fraction)
    selected_terms = materialize(
        examples.select("grade", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(when(g_flagged > 0, g_flagged + g_clean).alias("evidence"))
        .where(col("evidence") >= MIN_EVIDENCE)
    )
    return materialize(
        examples.select("example", explode("terms").alias("term"))
        .join(broadcast_if_small(selected_terms.select("term")), "term", "left_semi")
        .groupBy("example", "term")
        .count()
        .groupBy("term")
        .agg(sort_array(collect_list(struct("example", "count"))).alias("uses"))
    )


def _split_terms(texts: pa.Array) -> tuple[WordBatch, np.ndarray, pa.Array]:
    """Tokenize texts and return the lowercase words, their dictionary codes and the term array.

    A word is a run of letters and digits. The word with code ``i`` is term ``2 * i``, and its stem
    is term ``2 * i + 1`` (null for short words). Stems let rare inflections share a weight.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(cleaned, _IS_TERM_BYTE)
    codes, distinct_words = words.coded()
    stems = pc.utf8_replace_slice(distinct_words, STEM_LENGTH, sys.maxsize, "-")
    stems = pc.if_else(
        pc.greater(pc.utf8_length(distinct_words), STEM_LENGTH), stems, None
    )
    interleaved_indices = np.arange(2 * len(distinct_words)).reshape(2, -1).T.ravel()
    return (
        words,
        codes,
        pa.concat_arrays([distinct_words, stems]).take(interleaved_indices),
    )


def _extract_terms(texts: pa.Array) -> Mapping[str, pa.Array]:
    words, codes, terms = _split_terms(texts)
    flat_terms = terms.take((2 * codes[:, None] + [0, 1]).ravel())
    offsets = sizes_to_offsets(np.asarray(flat_terms.is_valid()))[2 * words.bounds]
    return {"terms": pa.LargeListArray.from_arrays(offsets, flat_terms.drop_null())}


def _vectorize_texts(texts: pa.Array, vocabulary: pa.Array) -> SparseFeatures:
    words, codes, terms = _split_terms(texts)
    columns = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().reshape(-1, 2)[codes]
    )
    matches = np.nonzero(columns >= 0)
    width = len(vocabulary) + 1
    flat_indices, counts = np.unique(
        words.owners()[matches[0]] * width + columns[matches], return_counts=True
    )
    return _log_scale_counts(SparseFeatures(*np.divmod(flat_indices, width), counts))
