"""File utilities for any Hadoop-compatible file system accessible from the Spark session."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that Spark reads exactly that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raise `FileExistsError` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the temporary path `draft` to `path`, which must not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)
