"""A store for the large lookup tables, bucketed and partitioned so a pull reads only what it needs.

Profiles and profile details are bucketed and sorted by ``contact_id``. Joins never shuffle their
wide rows, and contact lookups scan only the matching buckets. Customer sites and prospects are
partitioned by *area*, the leading digits of the normalized ZIP, and the areas of a run's leads
become a partition filter.

The store is rebuilt for each data delivery, which publishes a new version. Between deliveries,
upserts and deletes go to a change log, which is stored next to the base table in the same layout
and merged on read. An update therefore never rewrites the table, and joins and lookups stay cheap.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from leadloom.errors import InputError
from leadloom.functions.text import clean_zip
from leadloom.session import run_in_parallel
from leadloom.sources import files
from leadloom.sources.lasting import VersionedOutput
from leadloom.sources.scratch import materialize, scratch_folder
from leadloom.sources.tables import Tables

BY_PERSON = ("profiles", "profile_details")
BY_AREA = {"customer_sites": ("service_zip", "billing_zip"), "prospects": ("zip",)}

# Upsert key of each table. An upsert replaces all rows with the same key value.
KEYS = {
    "profiles": "contact_id",
    "profile_details": "contact_id",
    "customer_sites": "customer_id",
    "prospects": "prospect_id",
}

# Lookups of up to this many contacts use an IN predicate, which also skips pages within a bucket.
MAX_LISTED_IDS = 2_000

# Target file size and bounds for the default n_buckets and zip_digits. Spark allows 100,000 buckets.
_ROWS_PER_FILE = 500_000
_FEWEST_BUCKETS = 32
_MOST_BUCKETS = 100_000
_MOST_DIGITS = 4

_LAYOUT_FILE = "_LAYOUT.json"
_NO_AREA = -1
_IS_CHANGE = "_is_store_change"
_BUCKET = "_store_bucket"


@dataclass(frozen=True)
class _StoreLayout:
    """The bucketing, partitioning and schemas of one store version's tables and change logs."""

    n_buckets: int
    zip_digits: int
    schemas: dict[str, dict]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.schemas[name])

    def write(self, name: str, rows: DataFrame, location: str) -> None:
        if name in BY_PERSON:
            _write_bucketed_by_contact(rows, location, self.n_buckets)
        else:
            _write_partitioned_by_area(rows, location, BY_AREA[name], self.zip_digits)

    def open(self, spark: SparkSession, name: str, location: str) -> DataFrame:
        if name in BY_PERSON:
            return _read_bucketed_by_contact(
                spark, location, self.schema(name), self.n_buckets
            )
        read_schema = (
            self.schema(name).add("home_area", "integer").add("area", "integer")
        )
        return spark.read.schema(read_schema).parquet(files.literal(location))

    def open_keys(self, spark: SparkSession, name: str, location: str) -> DataFrame:
        key_schema = StructType([self.schema(name)[KEYS[name]]])
        return spark.read.schema(key_schema).parquet(files.literal(location))


def build_store(
    tables: Tables,
    path: str,
    names: Sequence[str] = (*BY_PERSON, *BY_AREA),
    n_buckets: int | None = None,
    zip_digits: int | None = None,
) -> str:
    """Publish the named tables as a new store version at ``path`` and return the version's folder.

    Missing tables are skipped. Bucketed tables share ``n_buckets`` and partitioned tables share
    ``zip_digits``; by default, both scale with the row count.
    """
    if unknown := sorted(set(names) - {*BY_PERSON, *BY_AREA}):
        raise InputError(f"a store cannot hold {unknown}")
    if files.literal(path) != path:
        raise InputError(
            f"Spark cannot keep buckets under a path with glob characters: {path}"
        )
    spark = tables.spark
    dfs = {
        name: tables.verified(name)
        for name in names
        if tables.optional(name) is not None
    }
    if not dfs:
        raise InputError(f"none of the tables {list(names)} exists")

    def estimate_files(table_names: Sequence[str]) -> int:
        n_rows = max(
            (dfs[name].count() for name in table_names if name in dfs), default=0
        )
        return n_rows // _ROWS_PER_FILE + 1

    n_buckets = n_buckets or min(
        max(estimate_files(BY_PERSON), _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    zip_digits = zip_digits or min(
        math.floor(math.log10(estimate_files(BY_AREA))) + 1, _MOST_DIGITS
    )

    schemas = {name: df.schema.toNullable().jsonValue() for name, df in dfs.items()}
    layout = _StoreLayout(n_buckets, zip_digits, schemas)
    with VersionedOutput(spark, path).publish() as folder:
        writes = (
            partial(layout.write, name, dfs[name], f"{folder}/{name}") for name in dfs
        )
        run_in_parallel(spark, *writes)
        files.write_text(spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(asdict(layout)))
    return folder


def update_store(
    spark: SparkSession,
    path: str,
    name: str,
    rows: DataFrame | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Apply upserts and deletes to one table. The cost depends only on the changes since the build.

    ``rows`` are upserted: they replace all stored rows with the same key (see ``KEYS``), or are
    inserted. Keys in ``removed`` are deleted, unless they also appear in ``rows``. Updates are
    atomic for readers opening the store, and idempotent.

    Replaced and deleted rows remain in the files. To compact the change log or permanently erase
    a person's data, rebuild the store from its own :class:`StoredTables` and delete the old version.
    """
    version, layout = _load_current_version(spark, path)
    if name not in layout.schemas:
        raise InputError(f"the store at {path} does not hold {name}")
    key, schema = KEYS[name], layout.schema(name)
    rows = _conform_to_schema(
        spark.createDataFrame([], schema) if rows is None else rows, schema, name
    )
    keys = rows.select(key)
    if name in BY_PERSON and (
        duplicate := keys.groupBy(key).count().where("count > 1").first()
    ):
        raise InputError(
            f"the changes to {name} have {key} {duplicate[key]} more than once"
        )
    if removed is not None:
        keys = keys.union(_conform_to_schema(removed, keys.schema, name))
    if not keys.where(isnull(key)).isEmpty():
        raise InputError(f"a change to {name} has no {key}")

    change_log = _get_change_log(spark, version, name)
    if previous_path := change_log.current():
        previous_df = _drop_area_replicas(
            name, layout.open(spark, name, f"{previous_path}/rows")
        )
        rows = rows.unionByName(previous_df.join(keys, key, "left_anti"))
        keys = keys.union(layout.open_keys(spark, name, f"{previous_path}/keys"))
    with change_log.publish() as folder:
        layout.write(name, rows.withColumn(_IS_CHANGE, lit(True)), f"{folder}/rows")
        keys.distinct().write.parquet(f"{folder}/keys")


class StoredTables(Tables):
    """Input tables read from the current version of ``store``, if it has them.

    DataFrames passed explicitly take precedence over the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        folder: str | None = None,
        verify: bool = False,
        **frames: DataFrame,
    ):
        self.store = store
        version, layout = _load_current_version(spark, store)
        self._n_buckets = layout.n_buckets
        self._zip_digits = layout.zip_digits
        names = layout.schemas.keys() - frames.keys()
        self._stored = {
            name: _merge_changes(spark, version, layout, name) for name in names
        }
        deduplicated = {
            name: _drop_area_replicas(name, df) for name, df in self._stored.items()
        }
        super().__init__(spark, folder, verify, **deduplicated, **frames)

    def of_people(self, name: str, contacts: DataFrame) -> DataFrame | None:
        df = super().of_people(name, contacts)
        if name not in self._stored:
            return df
        ids = [
            row[0]
            for row in contacts.select("contact_id").distinct().take(MAX_LISTED_IDS + 1)
        ]
        if len(ids) <= MAX_LISTED_IDS:
            return df.where(_build_in_predicate("contact_id", ids))
        contact_id = col("contact_id").cast(df.schema["contact_id"].dataType)
        buckets = contacts.select(
            pmod(F.hash(contact_id), lit(self._n_buckets))
        ).distinct()
        bucket_ids = [bucket for (bucket,) in buckets.collect()]
        return (
            self._stored[name]
            .where(_build_in_predicate(_BUCKET, bucket_ids))
            .drop(_BUCKET)
        )

    def near(self, name: str, locations: DataFrame) -> DataFrame:
        if name not in self._stored:
            return super().near(name, locations)
        zips = locations.select("zip").distinct()
        areas = zips.select(
            _get_zip_area("zip", self._zip_digits).alias("area")
        ).distinct()
        # Safe to collect: the number of areas is bounded by the ZIP prefix length.
        area_ids = [area for (area,) in areas.collect() if area != _NO_AREA]
        area = col("area")
        home_area = col("home_area")
        df = self._stored[name].where(area.isin(area_ids))
        return df.where((area == home_area) | ~home_area.isin(area_ids)).drop(
            "area", "home_area"
        )


def open_tables(
    spark: SparkSession, folder: str, store: str | None, **frames: DataFrame
) -> Tables:
    """Return a job's input tables with schema validation enabled, backed by ``store`` if given."""
    if store is None:
        return Tables(spark, folder, verify=True, **frames)
    return StoredTables(spark, store, folder, verify=True, **frames)


def create_scratch_store(spark: SparkSession, folder: str, *names: str) -> StoredTables:
    """Return the tables in ``folder``, with the named ones in a temporary store for this run."""
    store = scratch_folder(spark)
    build_store(Tables(spark, folder), store, names)
    return StoredTables(spark, store, folder)


def _load_current_version(spark: SparkSession, path: str) -> tuple[str, _StoreLayout]:
    version = VersionedOutput(spark, path).current()
    if version is None:
        raise InputError(f"there is no finished store at {path}")
    return version, _StoreLayout(
        **json.loads(files.read_text(spark, f"{version}/{_LAYOUT_FILE}"))
    )


def _get_change_log(spark: SparkSession, version: str, name: str) -> VersionedOutput:
    """Return a table's cumulative change log: the changed ``keys`` and their current ``rows``."""
    return VersionedOutput(spark, f"{version}/changes/{name}")


def _merge_changes(
    spark: SparkSession, version: str, layout: _StoreLayout, name: str
) -> DataFrame:
    log_path = _get_change_log(spark, version, name).current()
    if log_path is None:
        return layout.open(spark, name, f"{version}/{name}")
    key = KEYS[name]
    changed_keys = layout.open_keys(spark, name, f"{log_path}/keys")
    if name in BY_AREA:
        base_df = layout.open(spark, name, f"{version}/{name}").join(
            changed_keys, key, "left_anti"
        )
        return layout.open(spark, name, f"{log_path}/rows").unionByName(base_df)
    # A union would lose the bucketing, so scan both folders as one table.
    combined_glob = f"{version}/{{{name},{log_path.removeprefix(version + '/')}/rows}}"
    read_schema = layout.schema(name).add(_IS_CHANGE, "boolean")
    df = _read_bucketed_by_contact(spark, combined_glob, read_schema, layout.n_buckets)
    is_replaced = (df[key] == changed_keys[key]) & isnull(_IS_CHANGE)
    return df.join(changed_keys, is_replaced, "left_anti").drop(_IS_CHANGE)


def _drop_area_replicas(name: str, df: DataFrame) -> DataFrame:
    if name in BY_PERSON:
        return df.drop(_BUCKET)
    return df.where("area = home_area").drop("area", "home_area")


def _build_in_predicate(column: str, values: Sequence[int | None]) -> str:
    """Build an IN predicate as a SQL string, so a long list reaches the JVM in a single call."""
    literals = ", ".join(f"{value}L" for value in values if value is not None)
    return f"{column} IN ({literals})" if literals else "false"


def _conform_to_schema(changes: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Cast changes to the stored schema and materialize them so that all reads are consistent."""
    input_columns = {column.lower() for column in changes.columns}
    if missing := [
        column for column in schema.names if column.lower() not in input_columns
    ]:
        raise InputError(f"the changes to {name} lack the columns {missing}")
    return materialize(changes.to(schema))


def _write_bucketed_by_contact(rows: DataFrame, location: str, n_buckets: int) -> None:
    # Repartition to match the bucketing, so each task writes one fully sorted bucket file.
    writer = rows.repartition(n_buckets, "contact_id").write.format("parquet")
    with _temporary_catalog_table(rows.sparkSession) as table:
        writer = writer.bucketBy(n_buckets, "contact_id").sortBy("contact_id")
        writer.saveAsTable(table, path=location)


def _read_bucketed_by_contact(
    spark: SparkSession, location: str, schema: StructType, n_buckets: int
) -> DataFrame:
    escaped = location.replace("'", "\\'")
    with _temporary_catalog_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet CLUSTERED BY (contact_id)"
            f" SORTED BY (contact_id) INTO {n_buckets} BUCKETS LOCATION '{escaped}'"
        )
        # Spark evaluates file name filters before opening a file, which enables bucket pruning.
        bucket = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("bigint")
        return spark.table(table).withColumn(_BUCKET, bucket)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table = f"leadloom_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _write_partitioned_by_area(
    rows: DataFrame, location: str, zip_columns: Sequence[str], digits: int
) -> None:
    """Write each row to the area partition of each of its ZIPs; the first is its ``home_area``."""
    areas = [_get_zip_area(column, digits) for column in zip_columns]
    df = rows.withColumn("home_area", areas[0])
    df = df.withColumn("area", explode(array_distinct(array(*areas))))
    # Unlike a repartition, a rebalance splits a skewed area across tasks.
    df.hint("rebalance", "area").write.partitionBy("area").parquet(location)


def _get_zip_area(raw_zip: str, digits: int) -> Column:
    """Return a ZIP's leading digits as an integer. ZIPs without such a prefix share an extra area."""
    zip_code = clean_zip(raw_zip)
    prefix = regexp_extract(zip_code, f"^[0-9]{{{digits}}}", 0).try_cast("int")
    return when(zip_code.isNull(), _NO_AREA).otherwise(
        coalesce(prefix, lit(10**digits))
    )
