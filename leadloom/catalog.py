"""Registry of built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from leadloom.queries import (
    inputs,
    learning,
    markets,
    matching,
    planning,
    pulls,
    responses,
    searches,
    selection,
    streams,
    tuning,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    pulls,
    selection,
    planning,
    searches,
    matching,
    responses,
    inputs,
    upkeep,
    markets,
    tuning,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_duckdb_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if there is none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )
