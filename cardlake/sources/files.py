"""The few things on a shared file system that Spark's readers and writers don't do."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    files, location = _file_system(spark, path)
    return files.exists(location)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Only for a folder that the same run made."""
    files, location = _file_system(spark, folder)
    files.delete(location, True)


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly under ``folder`` that Spark finished writing."""
    files, pattern = _file_system(spark, f"{folder}/*/_SUCCESS")
    return [found.getPath().getParent().getName() for found in files.globStatus(pattern) or []]


class RefreshRunning(RuntimeError):
    """Another run is changing the same tables."""


@contextmanager
def exclusive_run(spark: SparkSession, root: str) -> Iterator[None]:
    """Keep other runs off the tables under ``root`` by a lock file.

    A run that is killed leaves the file behind. It has to be deleted by hand then, once
    it is certain that nothing runs.
    """
    files, lock = _file_system(spark, f"{root}/_running")
    if not files.createNewFile(lock):
        raise RefreshRunning(f"another run is changing {root}; if none is, delete {lock}")
    try:
        yield
    finally:
        files.delete(lock, False)
