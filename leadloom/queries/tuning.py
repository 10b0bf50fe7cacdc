"""Queries for tuning match thresholds, search radius, target titles and minimum revenue."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import tuning
from leadloom.sources.tables import Tables


def title_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each target's matching contacts and companies at each title threshold."""
    return tuning.title_threshold_sweep(Tables(spark, data_dir))


def address_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts the matchback would remove at each address threshold."""
    return tuning.address_threshold_sweep(Tables(spark, data_dir))


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each branch's eligible contacts at each search radius."""
    return tuning.radius_sweep(Tables(spark, data_dir))


def near_miss_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's 20 most frequent job titles that score just below the threshold."""
    return tuning.near_miss_titles(Tables(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate company revenue quantiles for each industry."""
    return tuning.approx_revenue_quantiles(Tables(spark, data_dir).companies)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent job titles at each management level."""
    return tuning.approx_frequent_titles(Tables(spark, data_dir).contacts)
