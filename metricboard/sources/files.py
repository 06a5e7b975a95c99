"""Helpers for small files and directories on any Hadoop file system: HDFS, object storage or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Directory:
    """A directory that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._resolve(name))

    def subfolders(self, pattern: str) -> list[Directory]:
        """List the subdirectories that match a glob pattern."""
        statuses = self._system.globStatus(self._resolve(pattern)) or []
        return [
            Directory(self._spark, f"{self.path}/{status.getPath().getName()}")
            for status in statuses
        ]

    def read_text(self, name: str) -> str | None:
        """Read a text file. Return None if it is missing or empty, as it can be after an interrupted write."""
        if not self.has(name):
            return None
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode() or None
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a file with ``text``."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a file with ``content``."""
        stream = self._system.create(self._resolve(name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def session_subfolder(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        self._system.deleteOnExit(self._resolve(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str, marker_file: str) -> Iterator[Directory]:
        """Yield a new subdirectory. It is deleted on success, starting with ``marker_file``, and kept on failure."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._system.mkdirs(self._resolve(name))
        yield Directory(self._spark, f"{self.path}/{name}")
        self._system.delete(self._resolve(f"{name}/{marker_file}"), False)
        self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``. A checkpointed DataFrame has no input files."""
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (hadoop_path(uri(name)) for name in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
