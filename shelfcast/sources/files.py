"""Helpers for small control files on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import posixpath
import uuid
from datetime import date
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def find_last_matching_name(
    spark: SparkSession, directory: str, pattern: str
) -> str | None:
    """Return the lexicographically last name in the directory that matches a glob pattern, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    text = json.dumps(document, indent=2, allow_nan=False, default=date.isoformat)
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), generate_unique_name("_draft"))
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


class OwnedDirectory:
    """A uniquely named directory created by this process. The process may delete only directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = generate_unique_name(prefix)
        self.path = posixpath.join(parent, self.name)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
