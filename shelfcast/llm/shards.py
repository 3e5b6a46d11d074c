"""Binary shard files that Spark tasks write and read directly, on any filesystem supported by PyArrow.

Writes are atomic and idempotent: a retried task produces the same file name and content. A directory is complete once
Spark has committed the manifest table that lists its files, and readers rely on that manifest.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, raising ``FileExistsError`` if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.get_qualified_uri(spark, folder)


def task_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create_shard(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file unique to this task attempt, and rename the file to ``name`` on success."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, posixpath.join(folder, name))


def open_shard(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(posixpath.join(folder, name))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest into as many partitions as files, since it is tiny relative to the work it represents."""
    return manifest.repartition(max(manifest.count(), 1))
