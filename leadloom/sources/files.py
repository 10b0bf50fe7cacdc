"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern under ``folder``, which need not exist."""
    fs, path = get_file_system(spark, f"{literal(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and any missing parent folders. Fails if the file exists."""
    fs, path = get_file_system(spark, file)
    fs.create(path, False).close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    fs, path = get_file_system(spark, file)
    with closing(fs.create(path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small file into a string."""
    fs, path = get_file_system(spark, file)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def to_hadoop_path(spark: SparkSession, location: str):
    """Convert ``location`` to a Hadoop ``Path`` for the file system from :func:`get_file_system`."""
    return spark._jvm.org.apache.hadoop.fs.Path(location)
