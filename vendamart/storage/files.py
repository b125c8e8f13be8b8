"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def find_files(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob pattern."""
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", directory)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def make_exists_check(spark: SparkSession, directory: str) -> Callable[[str], bool]:
    """Return a function that checks whether a name exists in `directory`, without listing it."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    get_child_path = functools.lru_cache(maxsize=4)(
        lambda name: path.suffix(f"/{name}")
    )
    return lambda name: file_system.exists(get_child_path(name))


def create_file(spark: SparkSession, file_path: str, content: str = "") -> None:
    """Create a small file and any missing parent directories; fail if the file exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, file_path: str) -> str:
    """Read a small file as text."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def rename(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Move a file or directory; fail if the destination exists."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, old_path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Cannot rename {old_path} to {new_path}")


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
