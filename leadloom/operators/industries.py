"""Industry filters. Codes must match exactly; an empty code list accepts every company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
)

from leadloom.functions.text import comma_items

# Join key meaning "any industry". The empty string is never a valid code.
_WILDCARD_CODE = ""


def is_industry_accepted() -> Column:
    """Return whether the ``wanted_codes`` array is empty or overlaps the company's ``codes``."""
    return expr("size(wanted_codes) = 0 OR arrays_overlap(wanted_codes, codes)")


def company_code_keys() -> Column:
    """Return join keys for ``codes``, which overlap :func:`wanted_code_keys` iff accepted."""
    return array_append("codes", _WILDCARD_CODE)


def wanted_code_keys() -> Column:
    """Return join keys for ``wanted_codes``, using the wildcard if it is empty."""
    return expr(f"if(size(wanted_codes) = 0, array('{_WILDCARD_CODE}'), wanted_codes)")


def join_targets_by_industry(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each row to every ``target_id`` whose industry filter accepts its ``codes`` array.

    ``n_shared`` is the number of codes they have in common.
    """
    target_codes = targets.select(
        "target_id", comma_items("industry_codes").alias("wanted_codes")
    )
    pairs = (
        df.withColumn("code", explode(company_code_keys()))
        .join(target_codes.withColumn("code", explode(wanted_code_keys())), "code")
        .withColumn("shared", array_intersect("codes", "wanted_codes"))
    )
    # The join emits one row per shared code. Keep only the lowest to deduplicate without a shuffle.
    deduplicated = pairs.where(
        col("code") == coalesce(array_min("shared"), lit(_WILDCARD_CODE))
    )
    return deduplicated.select(
        "target_id", *df.columns, size("shared").alias("n_shared")
    )
