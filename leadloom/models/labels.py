"""Imputation of missing management levels and industry codes with a naive Bayes classifier.

The model is a table of counts, trained by aggregation and applied by a join, so neither the
vocabulary nor the label set has to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    log,
    log1p,
    struct,
    when,
)

from leadloom.functions.text import comma_items, match_key, words
from leadloom.models.examples import is_held_out, prefix_features
from leadloom.operators.rows import distinct_keys
from leadloom.sources.scratch import materialize

# Each feature's counts are smoothed toward the label prior with this many pseudo-counts, so that
# a word seen only once carries little weight.
SMOOTHING = 20

# Added to every example, so its counts equal the overall label counts.
_BIAS_FEATURE = ""


def predict_management_level(contacts: DataFrame) -> DataFrame:
    """Infer ``predicted_level`` from the job title for each unlabelled or held-out contact."""
    distinct_contacts = distinct_keys(
        contacts, ["contact_id", "management_level", "job_title"]
    )
    features = concat(
        prefix_features("word", words("job_title")),
        prefix_features("title", array(match_key("job_title"))),
    )
    predictions = predict_labels(
        distinct_contacts, "contact_id", "management_level", ["job_title"], features
    )
    return predictions.withColumnRenamed("predicted", "predicted_level")


def predict_industry_code(companies: DataFrame) -> DataFrame:
    """Infer ``predicted_code`` from name and keywords for each unlabelled or held-out company."""
    labelled = companies.withColumn("main_code", get(comma_items("industry_codes"), 0))
    keywords = comma_items("lower(industry_keywords)")
    features = concat(
        prefix_features("word", words("company_name")),
        prefix_features("keyword", keywords),
        prefix_features("first keyword", F.slice(keywords, 1, 1)),
    )
    input_columns = ["company_name", "industry_keywords"]
    predictions = predict_labels(
        labelled, "company_id", "main_code", input_columns, features
    )
    return predictions.withColumnRenamed("predicted", "predicted_code")


def predict_labels(
    df: DataFrame,
    id_column: str,
    label_column: str,
    input_columns: Sequence[str],
    features: Column,
) -> DataFrame:
    """Train on labelled rows outside the holdout set and return the rest with a ``predicted`` label.

    ``features`` builds an array of strings from ``input_columns``. Inputs are deduplicated before
    classification. The prediction is null only if the training set is empty.
    """
    examples = materialize(
        df.select(id_column, label_column, struct(*input_columns).alias("input"))
    )
    is_training = isnotnull(label_column) & ~is_held_out(id_column)

    def explode_features(inputs: DataFrame) -> DataFrame:
        feature = explode(array_append(features, _BIAS_FEATURE))
        return inputs.select("*", "input.*").withColumn("feature", feature)

    training = (
        examples.where(is_training)
        .groupBy("input", col(label_column).alias("label"))
        .count()
    )
    counts = (
        explode_features(training)
        .groupBy("feature", "label")
        .agg(F.sum("count").alias("n"))
    )
    to_predict = examples.where(~is_training)
    predictions = (
        explode_features(distinct_keys(to_predict, ["input"]))
        .join(materialize(_compute_log_odds_weights(materialize(counts))), "feature")
        .groupBy("input", "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("belief"))
        .groupBy("input")
        .agg(expr("min_by(label, (-belief, label)) AS predicted"))
    )
    return to_predict.join(materialize(predictions), "input", "left").drop("input")


def _compute_log_odds_weights(counts: DataFrame) -> DataFrame:
    """Compute log-odds weights as integers scaled by 1e6, so that sums are order-independent.

    A label that shares no feature with an example can only win if it is the majority label, so
    that is the only label included as a candidate for every example.
    """
    is_bias = col("feature") == _BIAS_FEATURE
    label_counts = counts.where(is_bias).selectExpr("label", "n AS n_label")
    majority_label = label_counts.agg(expr("min_by(label, (-n_label, label))")).scalar()
    label_prior = col("n_label") / label_counts.agg(F.sum("n_label")).scalar()
    evidence = when(is_bias, 0).otherwise(log1p(col("n") / (SMOOTHING * label_prior)))
    return (
        counts.where(~is_bias | (col("label") == majority_label))
        .join(label_counts, "label")
        .select(
            "feature",
            "label",
            floor(1e6 * log("n_label")).alias("prior"),
            floor(1e6 * evidence).alias("evidence"),
        )
    )
