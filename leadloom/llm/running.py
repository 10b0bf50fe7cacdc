"""Skew-tolerant running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from leadloom.sources.scratch import materialize


def add_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every entry in ``value_cols``.

    Rows are range-partitioned evenly, so a skewed group spans many tasks. Each partition is summed
    locally and then offset by the totals of the preceding partitions. With no ``keys``, all rows
    form one group. ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(ranged).withColumn("run", struct(*keys, "slice"))

    prior_partitions = _preceding_rows_frame(
        Window.partitionBy(*keys or [lit(0)]).orderBy("slice")
    )
    offset_cols = [
        F.sum(F.sum(value)).over(prior_partitions).alias(name)
        for name, value in value_cols.items()
    ]
    offsets = (
        partitioned.groupBy(*keys, "slice", "run")
        .agg(
            struct(*offset_cols).alias("carried"),
            count("*").over(prior_partitions).alias("behind"),
        )
        .where("behind > 0")
    )
    prior_rows = _preceding_rows_frame(Window.partitionBy("run").orderBy(*order_by))
    prefix_sums = [
        zeroifnull(col("carried")[name]) + zeroifnull(F.sum(value).over(prior_rows))
        for name, value in value_cols.items()
    ]
    # Safe to broadcast: only a partition's first group can start earlier, so each has at most one offset.
    with_offsets = partitioned.join(
        broadcast(offsets.select("run", "carried")), "run", "left"
    )
    return with_offsets.select(*df.columns, *prefix_sums).toDF(*df.columns, *value_cols)


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
