"""Queries that backfill each streaming job from its full source table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.scratch import scratch_folder
from leadloom.sources.tables import Tables
from leadloom.streaming.backfill import backfill
from leadloom.streaming.people import CompanyBestContact, Matchback
from leadloom.streaming.responses import LatestProfiles, ResponseHealth
from leadloom.streaming.signals import DailyTopicCounts, IntentBursts, SignalRouting


def stream_signal_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each qualifying signal to every matching branch and industry as it arrives."""
    return backfill(SignalRouting(Tables(spark, data_dir), scratch_folder(spark)))


def stream_daily_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals per day and topic, handling late and duplicate events."""
    return backfill(DailyTopicCounts(Tables(spark, data_dir), scratch_folder(spark)))


def stream_intent_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's incoming signals into bursts of buying activity."""
    return backfill(IntentBursts(Tables(spark, data_dir), scratch_folder(spark)))


def stream_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest profiles from enrichment responses as they are saved."""
    return backfill(LatestProfiles(Tables(spark, data_dir), scratch_folder(spark)))


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly vendor API metrics: calls, records, expired logins and failures."""
    return backfill(ResponseHealth(Tables(spark, data_dir), scratch_folder(spark)))


def stream_matchback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen enriched contacts against customers and prospects as their profiles arrive."""
    return backfill(Matchback(Tables(spark, data_dir), scratch_folder(spark)))


def stream_company_best_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's top-ranked reachable contact as directory records arrive."""
    return backfill(CompanyBestContact(Tables(spark, data_dir), scratch_folder(spark)))
