"""Helpers for folder listings and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark job."""
    return exists(spark, f"{folder}/_SUCCESS")


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is missing or is the complete or partial output of a Spark job."""
    if is_complete(spark, folder):
        return
    for name in list_names(spark, folder):
        if not name.startswith(("_", ".", "part-")) and "=" not in name:
            raise FileExistsError(f"Not replacing {folder}: Spark didn't write {name}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, creating parent folders as needed. ``target`` must not exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
