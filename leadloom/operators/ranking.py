"""Skew-tolerant ranking within groups that avoids sorting all rows of a hot key in one task.

Every ``order`` must end in a tiebreaker column that is unique within its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from leadloom.operators.rows import estimate_parallelism
from leadloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_GROUP_ROWS = 250_000

_MAX_SALTS = 1024


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int | Column,
    rank_column: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark pushes a small constant limit below the shuffle. A large or column-valued limit is first
    applied to salted subgroups, which preserves each group's top rows.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    groupings = [keys]
    if isinstance(limit, Column) or limit > int(pushdown_threshold):
        salt = pmod(
            xxhash64(*df.columns), lit(min(estimate_parallelism(df), _MAX_SALTS))
        )
        groupings = [[*keys, salt], keys]
    for grouping in groupings:
        df = df.withColumn(rank_column, _row_number(grouping, order)).where(
            col(rank_column) <= limit
        )
    return df


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, SortOrder],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, as one column per entry of ``orders``."""
    df = materialize(df)
    if df.groupBy(*keys).count().where(col("count") > max_group_rows).isEmpty():
        return df.withColumns(
            {
                rank_column: _row_number(keys, order).cast("bigint")
                for rank_column, order in orders.items()
            }
        )
    for rank_column, order in orders.items():
        df = _number_rows_by_range(df, keys, order, rank_column)
    return df


def _number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order: SortOrder, rank_column: str
) -> DataFrame:
    """Range-partition the rows, number them per partition, and add each partition's offset."""
    repartitioned = df.repartitionByRange(estimate_parallelism(df), *keys, *order)
    # Range bounds are sampled, so materialize to give both uses the same partition ids.
    partitioned = materialize(repartitioned.withColumn("slice", spark_partition_id()))
    partitioned = partitioned.withColumn("group", struct(*keys))
    group_window = Window.partitionBy("group").orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("group", "slice")
        .count()
        .select("group", "slice", F.sum("count").over(preceding_window).alias("offset"))
        .where("offset > 0")
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast holds at
    # most one offset per partition.
    return (
        partitioned.join(broadcast(offsets), ["group", "slice"], "left")
        .withColumn(
            rank_column, zeroifnull("offset") + _row_number(["group", "slice"], order)
        )
        .select(*df.columns, rank_column)
    )


def _row_number(keys: Sequence[Column | str], order: SortOrder) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))
