"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can write to."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the path does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def make_new_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a folder and return a callback that deletes it. The path must not already exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return lambda: file_system.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new folder that is deleted on application exit, and return a callback that deletes it earlier."""
    cleanup = make_new_folder(spark, path)
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return lambda: cleanup() and file_system.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a small JSON metadata file, such as a progress record."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json_metadata(spark: SparkSession, path: str, default: Any) -> Any:
    """Parse a small JSON file. Return `default` if it is missing or malformed, e.g. after an interrupted write."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return default
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return default
    finally:
        stream.close()
