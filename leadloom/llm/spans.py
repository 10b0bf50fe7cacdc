"""Helpers for zero-based, half-open spans of words or lines in a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans_df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``(key_col, start, end)`` rows into a sorted array per key.

    Each key identifies one text, so the array size is bounded by that text's length.
    """
    window = Window.partitionBy(key_col).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span = struct(*(col(field).cast("int").alias(field) for field in ("start", "end")))
    return (
        spans_df.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(window))
        .groupBy(key_col, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key_col)
        .agg(sort_array(collect_list(span)).alias(output_col))
    )


def coalesce_spans(spans_col: str) -> Column:
    """Replace nulls in a spans column with an empty array."""
    return coalesce(spans_col, array().cast(SPANS_SCHEMA))


def total_span_length(spans_col: Column | str) -> Column:
    """Return the number of positions covered by an array of merged spans."""
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
