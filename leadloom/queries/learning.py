"""Machine learning queries. These have no reference SQL; the tests measure model quality."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.models import labels, lookalikes, sites
from leadloom.plans.customers import flag_customer_companies
from leadloom.plans.markets import find_uncovered_companies
from leadloom.sources.tables import Tables


def learn_management_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing management levels from job titles, as searches drop contacts without one."""
    return labels.predict_management_level(Tables(spark, data_dir).contacts)


def learn_industry_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a primary industry from name and keywords, as searches miss companies without one."""
    return labels.predict_industry_code(Tables(spark, data_dir).companies)


def customer_lookalike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company by its similarity to existing customers."""
    return lookalikes.customer_lookalike_scores(
        flag_customer_companies(Tables(spark, data_dir))
    )


def propose_branch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose ten new branch sites, each with the uncovered companies nearest to it."""
    return sites.propose_branch_sites(find_uncovered_companies(Tables(spark, data_dir)))
