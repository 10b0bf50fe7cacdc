"""Helpers for processing narrow per-document rows and joining the results back to the documents."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract,
    to_json,
    xxhash64,
)

DOCUMENT_KEY = "document"

NULL_ID_SENTINEL = 2**63 - 1

MAX_BROADCAST_BYTES = 32 << 20

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def document_key(*extra_columns: str) -> Column:
    """Build a non-null struct key that identifies documents and sorts by ``id``, null ids last.

    The ``digest`` field distinguishes rows that share an id but differ in text or in
    ``extra_columns``.
    """
    hash_columns = [col(name) for name in ("doc_id", "text", *extra_columns)]
    return F.struct(
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64(*hash_columns, *(column.isNull() for column in hash_columns)).alias(
            "digest"
        ),
    )


def cast_key_like(key: Column, stored_df: DataFrame, column: str) -> Column:
    """Cast a struct key to the type of ``column`` in a stored table, where fields are nullable.

    The join then needs no implicit cast, so it shares a shuffle with a window over the same key.
    """
    return key.cast(stored_df.schema[column].dataType)


def join_results(df: DataFrame, results: DataFrame, key: Column) -> DataFrame:
    """Left-join ``results``, which must have at most one row per ``DOCUMENT_KEY``, onto ``df``.

    ``key`` computes the join key from ``df``. Unmatched rows get nulls.
    """
    key_column = temp_column_name(df)
    result_columns = [column for column in results.columns if column != DOCUMENT_KEY]
    keyed_df = df.withColumn(key_column, key).drop(*result_columns)
    return keyed_df.join(
        results.withColumnRenamed(DOCUMENT_KEY, key_column), key_column, "left"
    ).drop(key_column)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_column = temp_column_name(df)
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` and return only the columns of ``docs``, with none overwritten."""
    aliases = [
        name if name.lower() in _OPERATOR_INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def file_order_key(df: DataFrame) -> Column | None:
    """Return a sort key for write order, or None if ``df`` is not read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
        part = regexp_extract(metadata.file_name, r"^part-(\d+)", 1).try_cast("bigint")
        sort_columns = (
            part.alias("part"),
            metadata.file_name.alias("file"),
            metadata.row_index.alias("row"),
        )
        df.select(*sort_columns)
    except AnalysisException:
        return None
    return F.struct(*sort_columns)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    return next(
        name
        for n in range(len(existing) + 1)
        if (name := f"working_{n}") not in existing
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Estimate a stored table's size and add a broadcast hint if it is at most ``max_bytes``.

    Larger tables are shuffled, and adaptive query execution splits the other side's skewed keys.
    """
    size_bytes = df.select(F.sum(octet_length(to_json(F.struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df
