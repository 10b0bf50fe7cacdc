"""Select sales leads from a contact directory with Spark."""

import sys

from pyspark import cloudpickle

from leadloom.errors import InputError
from leadloom.rules import Rules
from leadloom.sources.store import StoredTables, build_store, update_store
from leadloom.sources.tables import Tables

__all__ = [
    "InputError",
    "Rules",
    "StoredTables",
    "Tables",
    "build_store",
    "update_store",
]

# Pickle the few Python functions that run on executors by value, so executors need numpy,
# pandas and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
