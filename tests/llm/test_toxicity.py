import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from leadloom.llm import queries
from leadloom.llm.ordinal import SparseFeatures, fit_ordinal
from leadloom.llm.toxicity import (
    SeverityModel,
    fit_severity_model,
    score_toxicity,
    sample_training_examples,
)
from tests import plain
from tests.llm import corpus
from tests.llm.corpus import Doc

LABEL_SCHEMA = "doc_id bigint, grade int"


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.0, 1.5, 3.5])
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseFeatures(*np.nonzero(features), np.ones(features.sum())), 4, ranks, 0.5
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_severity_is_expected_value_of_grade(spark):
    model = SeverityModel({"grr": 2.0}, thresholds=[2.0, 4.0], grades=[0, 1, 5])
    docs = corpus.create_docs_df(
        spark, [Doc(1, "“GRR”, grr... Grr!"), Doc(2, "grr"), Doc(3, "grrr")]
    )
    rows = sorted(score_toxicity(docs, model).collect())
    assert rows[0].severity == pytest.approx(1 / (1 + np.exp(-2)) + 4 * 0.5)
    assert [(row.grade, row.toxic) for row in rows] == [
        (1, True),
        (0, False),
        (0, False),
    ]


def test_learns_labeled_grades_from_capped_sample(spark):
    # Made-up words stand in for insults of increasing severity.
    insults = ["", "grumpf", "snarlok", "vexbane snarlok"]
    docs = [
        Doc(n, f"{corpus.generate_text(n, 30)} {insults[n % 4]}") for n in range(400)
    ]
    docs = corpus.create_docs_df(spark, docs)
    labels = [*((n, n % 4) for n in range(300)), (None, 3), (4, None), (3, 0)]
    train_df = sample_training_examples(
        docs, plain.create_df(spark, labels, LABEL_SCHEMA), max_examples=200
    )
    assert train_df.count() == 200
    scored_df = score_toxicity(
        docs.where("doc_id >= 300"), fit_severity_model(train_df)
    )
    assert plain.rows(scored_df, "doc_id", "grade") == [
        (n, n % 4) for n in range(300, 400)
    ]


def reference_probabilities(text, weights, thresholds):
    """Return the probability of each grade under the ordinal logistic model."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    term_counts = Counter(words + [word[:4] + "-" for word in words if len(word) > 4])
    score = sum(
        weights.get(term, 0) * math.log2(1 + n) for term, n in term_counts.items()
    )
    return -np.diff(
        [1, *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds), 0]
    )


def test_fit_is_local_minimum_of_reference_loss_and_scores_match_expected_grade(spark):
    rng = random.Random(1)
    true_weights = {"grr": 1.0, "bah": 2.0, "fie": 3.0, "pox": 1.5}
    texts = [
        " ".join([f"n{n}", *rng.choices(list(true_weights), k=n % 3)])
        for n in range(900)
    ]
    grades = [
        rng.choices(range(3), reference_probabilities(text, true_weights, [2, 4]))[0]
        for text in texts
    ]
    docs = corpus.create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)])
    train_df = sample_training_examples(
        docs, plain.create_df(spark, enumerate(grades), LABEL_SCHEMA)
    )
    model = fit_severity_model(train_df, terms_per_pass=1)
    assert model.weights.keys() >= {"bah", "fie", "pox"}

    def loss(params):
        weights = dict(zip(model.weights, params, strict=False))
        thresholds = params[len(model.weights) :]
        likelihoods = (
            reference_probabilities(t, weights, thresholds)[g]
            for t, g in zip(texts, grades, strict=True)
        )
        return 0.5 * sum(map(abs, weights.values())) - sum(map(math.log, likelihoods))

    fitted = np.array([*model.weights.values(), *model.thresholds])
    steps = 0.05 * np.eye(len(fitted))
    assert loss(fitted) < min(loss(fitted + step) for step in (*steps, *-steps))
    expected = [
        reference_probabilities(t, model.weights, model.thresholds) @ model.grades
        for t in texts
    ]
    scores = plain.rows(score_toxicity(docs, model), "doc_id", "severity")
    assert [severity for _, severity in scores] == pytest.approx(expected)


def test_number_of_weighted_terms_is_not_capped(spark):
    term_expr = "if(id < 12000, 'w' || id div 2, 'plain')"
    columns = (
        "id AS example",
        "int(id < 12000) AS grade",
        f"array({term_expr}) AS terms",
    )
    train_df = spark.range(90_000).selectExpr(*columns)
    assert len(fit_severity_model(train_df).weights) == 6_000


def test_recall_and_precision_on_held_out_documents(spark, large_sample_dir):
    docs = queries.read_table(spark, large_sample_dir, "documents")
    labels = queries.read_table(spark, large_sample_dir, "labels")
    grades_df = labels.selectExpr("doc_id", "toxic AS grade")
    train_df = sample_training_examples(docs, grades_df.where("doc_id % 4 > 0"))
    model = fit_severity_model(train_df, queries.SEVERITY_STEPS)
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    test_df = docs.join(
        grades_df.where("doc_id % 4 = 0").toDF("doc_id", "flag"), "doc_id"
    )
    confusion_matrix = corpus.to_multiset(
        score_toxicity(test_df, model).drop("text").collect(), "flag", "toxic"
    )
    true_positives = confusion_matrix[1, True]
    assert true_positives / (true_positives + confusion_matrix[1, False]) >= 0.9
    assert true_positives / (true_positives + confusion_matrix[0, True]) >= 0.97


def test_trains_on_and_scores_edge_case_docs(spark, odd_docs):
    labels = plain.create_df(
        spark, [(n, int(60 <= n < 70)) for n in range(100)], LABEL_SCHEMA
    )
    model = fit_severity_model(sample_training_examples(odd_docs, labels))
    rows = corpus.collect_and_check_columns(score_toxicity(odd_docs, model))
    assert len(rows) == len(corpus.EDGE_CASE_DOCS)
    assert all(row.toxic for row in rows if row.doc_id in range(60, 70))
    empty_rows = [row for row in rows if not row.text]
    assert len({row.severity for row in empty_rows}) == 1 and not any(
        row.toxic for row in empty_rows
    )


def test_nothing_is_flagged_without_two_grades_or_a_predictive_term(spark, no_docs):
    labels = plain.create_df(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    docs = corpus.create_docs_df(spark, [Doc(1, "a"), Doc(2, "b"), Doc(3, None)])
    for train_docs in (no_docs, docs):
        model = fit_severity_model(
            sample_training_examples(train_docs, labels), queries.SEVERITY_STEPS
        )
        assert plain.column(score_toxicity(docs, model), "toxic") == [False] * 3
        assert score_toxicity(no_docs, model).select("severity").collect() == []


def test_query_scores_all_documents_and_detects_labeled_toxic_ones(
    spark, sample_dir, sample
):
    rows = queries.toxicity_severity(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc.doc_id for doc in sample)
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.2
    labels = queries.read_table(spark, sample_dir, "labels")
    label_by_id = dict(labels.select("doc_id", "toxic").collect())
    assert (
        np.mean([row.toxic for row in rows if label_by_id.get(row.doc_id) == 1]) >= 0.9
    )
    assert (
        np.mean([row.toxic for row in rows if label_by_id.get(row.doc_id) == 0]) <= 0.01
    )
