"""Lightweight file utilities for any Hadoop-compatible file system. Not used to read or write table rows."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([folder.rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI that Arrow can open in a Python task. Arrow uses the ``s3`` scheme, not ``s3a``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch all paths as one string. Streaming jobs create thousands of entries, and a Py4J call for each is slow.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new small file, so readers never see a partial write."""
    write_text(spark, path + ".pending", text)
    move(spark, path + ".pending", path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within one file system. ``new_path`` must not already exist."""
    (filesystem, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
