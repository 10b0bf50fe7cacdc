"""Jobs that share a SparkSession leave no state behind that breaks later jobs."""

from leadloom.catalog import QUERIES


def test_model_scoring_works_after_pull_with_observed_metrics(spark, sample_dir):
    QUERIES["account_list_leads"](spark, sample_dir)
    scores = QUERIES["customer_lookalike_scores"](spark, sample_dir)
    assert scores.select("score").distinct().count() > 1
