"""Access to a job's input tables by name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom.errors import InputError
from leadloom.session import run_in_parallel
from leadloom.sources.files import find
from leadloom.sources.schemas import TABLES, validate_schema, get_table_schema


class Tables:
    """Exposes each input table as an attribute, such as ``tables.contacts``.

    A table is the DataFrame passed under its name, from any source including JDBC, or else
    ``<folder>/<name>.parquet``. Files are loaded lazily, so a job needs only the tables
    that it reads.

    By default, files are read with their declared schema and no validation, so a missing column
    is read as nulls. With ``verify``, they are loaded through :meth:`verified`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        verify: bool = False,
        **frames: DataFrame,
    ):
        unknown = sorted(frames.keys() - TABLES.keys())
        if unknown:
            raise InputError(f"unknown tables {unknown}; the inputs are {list(TABLES)}")
        self.spark = spark
        self._folder = folder
        self._verify = verify
        self._given = frames
        self._opened = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = (
                self.verified(name) if self._verify else self._as_declared(name)
            )
        return self._opened[name]

    def open(self, *names: str) -> None:
        """Load several tables in parallel, so that a job fails fast on an invalid input."""
        run_in_parallel(self.spark, *(partial(getattr, self, name) for name in names))

    def optional(self, name: str) -> DataFrame | None:
        """Return an optional table, or ``None`` if it is neither passed in nor in the folder."""
        exists = self._folder is not None and find(
            self.spark, self._folder, f"{name}.parquet"
        )
        return self[name] if name in self._given or exists else None

    def of_people(self, name: str, contacts: DataFrame) -> DataFrame | None:
        """Return a superset of the ``profiles`` or ``profile_details`` rows for ``contacts``.

        Plain files require a full scan, whereas a store can prune. Returns ``None`` if
        ``profile_details`` does not exist.
        """
        return self[name] if name == "profiles" else self.optional(name)

    def near(self, name: str, locations: DataFrame) -> DataFrame:
        """Return a superset of the ``customer_sites`` or ``prospects`` in the locations' ZIPs."""
        return self[name]

    def verified(self, name: str) -> DataFrame:
        """Return a table with all its actual columns, raising if it violates the declared schema."""
        provided_df = self._given.get(name)
        df = (
            self.spark.read.parquet(self.path(name))
            if provided_df is None
            else provided_df
        )
        validate_schema(df, name)
        return df

    def path(self, name: str) -> str:
        """Return the path to a table's Parquet files."""
        if self._folder is None:
            raise InputError(
                f"the table {name} was not given, and there is no folder to read"
            )
        return f"{self._folder}/{name}.parquet"

    def _as_declared(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_table_schema(name)).parquet(self.path(name))
