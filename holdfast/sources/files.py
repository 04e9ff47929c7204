"""Path lookups and small-file I/O on any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so the catalog and file system resolve to the same location."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file, such as a manifest. Fails if the file already exists."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Like :func:`write_text`, but rename a temporary file so readers never see a partial write."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    write_text(spark, temp_location, text)
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _resolve_path(spark, temp_location)[1], path
    ):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
