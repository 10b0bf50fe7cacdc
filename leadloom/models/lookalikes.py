"""Which companies resemble the firm's customers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, concat, count, expr, lit

from leadloom.functions.text import comma_items
from leadloom.models.examples import is_held_out, prefix_features
from leadloom.sources.files import literal
from leadloom.sources.scratch import materialize, scratch_folder

_NUM_HASH_FEATURES = 1 << 12
_TOLERANCE = 1e-4

# The ridge penalty, in examples. It keeps a trait from earning a large weight by chance,
# and fades as the training set grows.
_PENALTY = 500.0


def customer_lookalike_scores(companies: DataFrame) -> DataFrame:
    """Each company's ``score``, its predicted chance of having ``is_customer`` true.

    A logistic regression on revenue, industries, keywords, country and whether the company is
    defunct. It is trained on the companies that aren't ``held_out``.
    """
    examples = _assemble_features(materialize(_extract_company_attributes(companies)))
    training = examples.where("NOT held_out").withColumn(
        "label", expr("double(is_customer)")
    )
    n_examples, customer_share = training.agg(count("*"), avg("label")).first()
    if n_examples and 0 < customer_share < 1:
        regression = LogisticRegression(regParam=_PENALTY / n_examples, tol=_TOLERANCE)
        predicted = _strip_training_summary(regression, training).transform(examples)
        scored = predicted.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = examples.withColumn("score", lit(customer_share or 0.0))
    return scored.select("company_id", "is_customer", "held_out", "score")


def _strip_training_summary(
    regression: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """The model without its training summary, which saving and loading leaves behind.

    The summary holds the session, and one that has observed a metric cannot be sent to tasks.
    """
    folder = scratch_folder(training.sparkSession)
    regression.fit(training).save(folder)
    return LogisticRegressionModel.load(literal(folder))


def _extract_company_attributes(companies: DataFrame) -> DataFrame:
    traits = concat(
        prefix_features("code", comma_items("industry_codes")),
        prefix_features("keyword", comma_items("lower(industry_keywords)")),
        prefix_features("country", array("country")),
        prefix_features("defunct", expr("array(string(is_defunct))")),
    )
    return companies.select(
        "company_id",
        "is_customer",
        is_held_out("company_id").alias("held_out"),
        traits.alias("traits"),
        expr("if(revenue > 0, ln(revenue / 1e6), 0) AS log_millions"),
        expr("(revenue > 0) IS NOT TRUE AS lacks_revenue"),
    )


def _assemble_features(described: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
    )
    parts = ["log_millions", "lacks_revenue", "hashed"]
    assembler = VectorAssembler(inputCols=parts, outputCol="features")
    return assembler.transform(hasher.transform(described))
