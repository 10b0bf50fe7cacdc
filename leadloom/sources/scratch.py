"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from leadloom.sources.files import get_file_system, literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_BROADCAST_ROWS = 50_000

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint directory and read it back.

    The result survives executor loss and can be reused. Spark also gets its file size statistics:
    a join broadcasts it only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and
    otherwise adds a new shuffle, which lets adaptive query execution (AQE) split skewed
    partitions. AQE cannot do that for a join fed directly by an aggregation on the join key.

    The result is bound to ``session``, which defaults to the session of ``df``.
    """
    spark = session or df.sparkSession
    return _write_and_reload(spark, df, scratch_folder(spark))


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``df`` and return it, followed by the value of each aggregate in ``metrics``.

    The metrics are observed during the write, so they don't trigger an extra job.
    """
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"metric_{index}") for index, metric in enumerate(metrics)
    )
    materialized_df = materialize(df.observe(observation, *aliased_metrics))
    return materialized_df, *observation.get.values()


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df``, counting rows during the write, and apply :func:`hint_shuffle_if_large`."""
    return hint_shuffle_if_large(*materialize_with_metrics(df, count("*")))


def hint_shuffle_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a sort-merge join if ``n_rows`` exceeds ``MAX_BROADCAST_ROWS``, to prevent a broadcast.

    Spark decides whether to broadcast by file size. Highly repetitive rows compress to a byte or
    two each, so it could otherwise collect millions of them on the driver.
    """
    return df.hint("merge") if n_rows > MAX_BROADCAST_ROWS else df


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing after each one and keeping only the final result.

    A step's scratch tables and the previous step's output are deleted once its result is written.
    """
    spark, previous_folders = df.sparkSession, []
    for step in steps:
        folder = scratch_folder(spark)
        with scratch_scope(spark):
            df = _write_and_reload(spark, step(df), folder)
        _delete_scratch_folders(spark, previous_folders)
        previous_folders = [folder]
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, freeing each table's files once it is written.

    Otherwise they remain until their plan is garbage collected, which may take half an hour.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder path that is accessible to all executors."""
    folder = f"{_get_checkpoint_dir(spark)}/leadloom/{uuid.uuid4().hex}"
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the block.

    DataFrames built in the block may depend on those folders, so write results before it exits.
    """
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        _delete_scratch_folders(spark, scoped_folders)


def _write_and_reload(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(literal(folder))


def _delete_scratch_folders(spark: SparkSession, scratch_folders: list[str]) -> None:
    for folder in scratch_folders:
        fs, path = get_file_system(spark, folder)
        fs.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return sc.getCheckpointDir()
