"""Branch territory and market coverage queries."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import markets, warm_leads
from leadloom.sources.tables import Tables


def assign_nearest_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible contact to the nearest branch in range."""
    return markets.assign_nearest_branch(Tables(spark, data_dir))


def territory_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in eligible contacts between pairs of branches."""
    return markets.territory_overlap(Tables(spark, data_dir))


def uncovered_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ZIPs with eligible contacts but no branch in range, each with its nearest branch."""
    return markets.uncovered_markets(Tables(spark, data_dir))


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each branch's market per industry into customers, prospects and new leads."""
    return markets.market_penetration(Tables(spark, data_dir))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct eligible contacts and companies in range per branch, region and overall."""
    return markets.approx_market_reach(Tables(spark, data_dir))


def customer_expansion_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unserved locations of existing customers, each with a contact and a branch."""
    return warm_leads.customer_expansion_sites(Tables(spark, data_dir))


def former_customer_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warm leads: reachable contacts who once worked for a customer and now work elsewhere."""
    return warm_leads.former_customer_staff(Tables(spark, data_dir))
