"""File helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Uniquely named folders created by this process. Only these are ever deleted.
_own_folders: set[str] = set()


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match `pattern`."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _resolve(spark, location)
    file_system.createNewFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI that resolves identically on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def register_owned_folder(folder: str) -> None:
    """Register `folder` as created by this process. It must not have existed beforehand."""
    _own_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> None:
    """Delete `folder` only if this process created it."""
    if folder in _own_folders:
        _own_folders.remove(folder)
        file_system, path = _resolve(spark, folder)
        file_system.delete(path, True)


@contextmanager
def transient_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary folder in `parent` and delete it on exit."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    register_owned_folder(folder)
    try:
        yield folder
    finally:
        remove_if_owned(spark, folder)
