"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None. Only that match is fetched from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_matches = fs.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file. The write is not atomic, so readers may see partial content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file. If it already exists, leave it unchanged and return False."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    _, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.exists(hadoop_path) and fs.rename(temp_hadoop_path, hadoop_path):
        return True
    fs.delete(temp_hadoop_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not create {path}.")
    return False


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/passing-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
