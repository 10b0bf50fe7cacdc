"""Evaluate the models on held-out rows against simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from leadloom import Tables
from leadloom.models import labels
from leadloom.models.lookalikes import customer_lookalike_scores
from leadloom.models.sites import propose_branch_sites
from leadloom.queries import learning
from leadloom.queries.fragments_sql import clean_zip
from leadloom.queries.matching_sql import SUPPRESS_CUSTOMERS
from leadloom.queries.searches_sql import BRANCH_ZIP_COVERAGE, ELIGIBLE_CONTACTS
from tests import plain


def first_item(text):
    return next(
        (item.strip(" ") for item in (text or "").split(",") if item.strip(" ")), None
    )


def check_against_majority_vote(examples, predictions):
    """Validate the predictions and return the number correct for the model and the baseline.

    ``examples`` are ``(id, label, key)``; the baseline predicts each key's most frequent label.
    """
    votes = defaultdict(Counter)
    for row_id, label, key in examples:
        if row_id % 5 and label is not None:
            votes[key][label] += 1
    total_votes = sum(votes.values(), Counter())
    to_predict = sorted(
        example for example in examples if example[0] % 5 == 0 or example[1] is None
    )
    assert [row[:2] for row in predictions] == [example[:2] for example in to_predict]
    assert {predicted for *_, predicted in predictions} <= total_votes.keys()
    baseline = sum(
        votes.get(key, total_votes).most_common(1)[0][0] == label
        for _, label, key in to_predict
    )
    return sum(label == predicted for _, label, predicted in predictions), baseline


def test_management_level_model_beats_majority_vote_by_title(spark, sample_dir):
    sql = "SELECT DISTINCT contact_id, management_level, lower(trim(job_title)) FROM contacts"
    examples = list(plain.bag(plain.run_sql(sample_dir, sql)))
    predictions = plain.rows(learning.learn_management_level(spark, sample_dir))
    correct, baseline = check_against_majority_vote(examples, predictions)
    assert correct > baseline


def test_industry_code_model_beats_majority_vote_by_first_keyword(spark, sample_dir):
    sql = "SELECT company_id, industry_codes, lower(industry_keywords) FROM companies"
    rows = plain.bag(plain.run_sql(sample_dir, sql))
    examples = [
        (n, first_item(codes), first_item(keywords)) for n, codes, keywords in rows
    ]
    predictions = plain.rows(learning.learn_industry_code(spark, sample_dir))
    correct, baseline = check_against_majority_vote(examples, predictions)
    assert correct > baseline


def test_held_out_labels_do_not_leak_into_level_predictions(spark, odd_dir):
    def get_predictions(contacts):
        return plain.rows(
            labels.predict_management_level(contacts), "contact_id", "predicted_level"
        )

    contacts = Tables(spark, odd_dir).contacts
    corrupted_level = expr("if(contact_id % 5 = 0, 'emperor', management_level)")
    expected = get_predictions(contacts)
    assert (
        get_predictions(contacts.withColumn("management_level", corrupted_level))
        == expected
    )
    assert None not in {level for _, level in expected}


@pytest.mark.parametrize(
    ("codes", "predicted"), [([], None), (["b", " ,a", "a,b"], "a")]
)
def test_company_without_text_falls_back_to_most_frequent_code(table, codes, predicted):
    training_rows = (
        dict(company_id=n, industry_codes=code) for n, code in enumerate(codes, 1)
    )
    companies = table(
        "companies", dict(company_id=0, industry_codes="z"), *training_rows
    )
    assert plain.rows(labels.predict_industry_code(companies)) == [(0, "z", predicted)]


def area_under_curve(is_customer, scores):
    n_pos = is_customer.sum()
    n_neg = (~is_customer).sum()
    rank_sum = scores.rank(na_option="top")[is_customer].sum()
    return (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_lookalike_auc_beats_revenue_baseline(spark, large_sample_dir):
    sql = f"""
        SELECT company_id, revenue, coalesce(company_id IN (
            SELECT company_id FROM profiles ANTI JOIN ({SUPPRESS_CUSTOMERS}) USING (contact_id)
        ), false) AS is_served FROM companies"""
    ground_truth = plain.run_sql(large_sample_dir, sql).to_pandas()
    scores = learning.customer_lookalike_scores(spark, large_sample_dir).toPandas()
    merged = scores.merge(ground_truth, validate="one_to_one")
    assert len(merged) == len(ground_truth)
    assert (merged.is_customer == merged.is_served).all()
    assert merged.score.between(0, 1).all()
    held_out = merged[merged.held_out]
    model_auc = area_under_curve(held_out.is_customer, held_out.score)
    revenue_auc = area_under_curve(held_out.is_customer, held_out.revenue)
    assert model_auc > revenue_auc


def test_held_out_labels_do_not_leak_into_lookalike_scores(spark, odd_dir):
    def get_scores(held_out_label):
        label = expr(f"if(company_id % 5 = 0, {held_out_label}, company_id % 3 = 0)")
        labelled = Tables(spark, odd_dir).companies.withColumn("is_customer", label)
        return dict(
            plain.rows(customer_lookalike_scores(labelled), "company_id", "score")
        )

    assert get_scores("true") == pytest.approx(get_scores("false"))


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 5]])
def test_lookalike_scores_are_zero_without_positive_examples(table, ids):
    companies = table("companies", *(dict(company_id=n) for n in ids))
    scores = customer_lookalike_scores(companies.withColumn("is_customer", lit(False)))
    assert plain.rows(scores, "company_id", "score") == [(n, 0.0) for n in ids]


def check_sites(result):
    points = result[["lat", "lon"]].to_numpy()
    assigned = result[["site_lat", "site_lon"]].to_numpy()
    sites = result[["site_id", "site_lat", "site_lon"]].drop_duplicates().to_numpy()
    assert sorted(sites[:, 0]) == list(
        range(1, min(10, len(np.unique(points, axis=0))) + 1)
    )
    costs = ((points - assigned) ** 2).sum(axis=1)
    assert costs == pytest.approx(
        ((points[:, None] - sites[:, 1:]) ** 2).sum(axis=2).min(axis=1)
    )

    def compute_inertia(groups):
        means = result.groupby(groups, observed=True)[["lat", "lon"]].transform("mean")
        return ((points - means.to_numpy()) ** 2).sum()

    assert costs.sum() == pytest.approx(compute_inertia(result.site_id))
    assert costs.sum() <= compute_inertia(pd.cut(result.lon, 10)) + 1e-9


def test_proposed_sites_serve_exactly_the_uncovered_companies(spark, data_dir):
    sql = f"""
        SELECT company_id, lat, lon
        FROM companies JOIN zip_centroids ON zip = {clean_zip("hq_zip")}
        WHERE company_id IN (SELECT company_id FROM ({ELIGIBLE_CONTACTS}))
          AND zip NOT IN (SELECT zip FROM ({BRANCH_ZIP_COVERAGE}))"""
    result = learning.propose_branch_sites(spark, data_dir).toArrow()
    expected = plain.run_sql(data_dir, sql)
    assert plain.bag(result.select(expected.column_names)) == plain.bag(expected)
    check_sites(result.to_pandas())


def test_points_on_one_meridian_produce_no_empty_clusters(spark):
    locations = [(n, float(n % 13) ** 1.5, -100.0) for n in range(40)]
    companies = plain.create_df(
        spark, locations, "company_id bigint, lat double, lon double"
    )
    check_sites(propose_branch_sites(companies, starts=1).toPandas())
