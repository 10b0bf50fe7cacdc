"""DataFrame utilities shared by the other operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of values in ``columns``."""
    return df.select(*columns).distinct()


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate a partition count for ``df``: the larger of the core and input file counts.

    The result is capped at the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism, len(df.inputFiles()))
    return min(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_fanout(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition ahead of a step that multiplies the row count.

    Adaptive query execution sizes partitions by input bytes, and would coalesce such work into a
    few tasks. It does not override an explicit partition count.
    """
    return df.repartition(estimate_parallelism(df), *columns)
