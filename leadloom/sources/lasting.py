"""Atomic, idempotent outputs that stay consistent when a job fails midway or is rerun.

Every write goes to a new subfolder, which becomes visible only once its commit marker exists.
No data is overwritten or deleted, so readers never see a partial write.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources import files

_COMMIT_MARKER = "_FINISHED"
_CURRENT_VERSION_FILE = "_CURRENT"


class VersionedOutput:
    """An output written to ``<path>/version-<n>``, where the latest committed version is current.

    For external readers, the pointer file ``<path>/_CURRENT`` names that folder. It is updated
    last, so it never points to an uncommitted version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        committed_folders = _list_committed_folders(
            self._spark, self._path, "version-[0-9]*"
        )
        return max(committed_folders, key=self._number, default=None)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder and commit it as current if the block succeeds."""
        folder = self._next_folder()
        yield folder
        self._make_current(folder)

    def withdraw(self) -> None:
        """Supersede the current version, if any, with an empty one to prevent stale reads."""
        if self.current():
            self._make_current(self._next_folder())

    def _make_current(self, folder: str) -> None:
        _write_commit_marker(self._spark, folder)
        files.write_text(
            self._spark,
            f"{self._path}/{_CURRENT_VERSION_FILE}",
            folder.rpartition("/")[2],
        )

    def _next_folder(self) -> str:
        existing_folders = files.find(self._spark, self._path, "version-[0-9]*")
        return f"{self._path}/version-{max(map(self._number, existing_folders), default=0) + 1:05d}"

    @staticmethod
    def _number(folder: str) -> int:
        return int(folder.rpartition("-")[2])


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of a Parquet table and read it back."""
    spark = df.sparkSession
    with VersionedOutput(spark, path).publish() as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(files.literal(folder))


class PartitionedTable:
    """An append-only Parquet table of numbered partitions, such as months, regions or micro-batches.

    Writes are idempotent: a partition that is written twice is read only once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def finished(self) -> set[int]:
        """Return the IDs of the committed partitions."""
        return set(self._folders())

    def add(self, df: DataFrame, partition_id: int) -> None:
        """Write and commit ``df`` as one partition."""
        folder = f"{self._new_attempt()}/part={partition_id}"
        df.write.parquet(folder)
        _write_commit_marker(self._spark, folder)

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed partitions, or all of them by default."""
        folders = self._folders()
        selected_folders = [
            folders[part_id]
            for part_id in (folders if partition_ids is None else partition_ids)
        ]
        return self._spark.read.schema(self._schema).parquet(
            *map(files.literal, selected_folders)
        )

    def _new_attempt(self) -> str:
        return f"{self._path}/attempt-{uuid.uuid4().hex}"

    def _folders(self) -> dict[int, str]:
        committed_folders = _list_committed_folders(
            self._spark, self._path, "attempt-*/part=*"
        )
        return {int(folder.rpartition("=")[2]): folder for folder in committed_folders}


def _write_commit_marker(spark: SparkSession, folder: str) -> None:
    files.touch(spark, f"{folder}/{_COMMIT_MARKER}")


def _list_committed_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    markers = files.find(spark, path, f"{pattern}/{_COMMIT_MARKER}")
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
