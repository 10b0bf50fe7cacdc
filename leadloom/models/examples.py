"""Shared model helpers for the holdout split and feature naming."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, col, concat, lit, transform

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the deterministic holdout set used for model evaluation."""
    return col(id_column) % HOLDOUT_MODULUS == 0


def prefix_features(prefix: str, values: Column) -> Column:
    """Convert an array's non-null values to features, using ``prefix`` to identify their type."""
    return transform(
        array_compact(values), lambda value: concat(lit(f"{prefix}: "), value)
    )
