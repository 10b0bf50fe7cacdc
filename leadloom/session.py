"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    # Joins on company, title or address rely on adaptive query execution (AQE) to handle skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow but CPU-intensive, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Allows a paged search's 1,500-result limit to be pushed down before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.session.timeZone": "UTC",
    # Allows the JVM to parse saved responses with duplicate JSON keys.
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single pull generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, so all sessions can share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("leadloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their Spark jobs overlap, and return results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
