"""Hadoop FileSystem helpers for operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Size(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._child("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't use Hadoop's default file system configuration."""
        return self._system.makeQualified(self._child("")).toUri().toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob `pattern`."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size(self) -> Size:
        """Return the recursive file count, excluding the top-level `_SUCCESS` marker, and the total size in bytes."""
        summary = self._system.getContentSummary(self._child(""))
        return Size(summary.getFileCount() - self.has("_SUCCESS"), summary.getLength())

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches the glob `pattern`, or None if nothing matches."""
        sorted_statuses = self._system.globStatus(self._child(pattern))
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if sorted_statuses
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary(self, prefix: str, until_exit: bool = False) -> Iterator[str]:
        """Create a temporary subdirectory, deleted on context exit or, if `until_exit` is set, on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            if until_exit:
                self._system.deleteOnExit(self._child(name))
            else:
                self._system.delete(self._child(name), True)

    def claim(self, name: str) -> Callable[[], object]:
        """Create a subdirectory, which must not already exist, and return a callback that deletes it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._system.mkdirs(self._child(name))
        return lambda: self._system.delete(self._child(name), True)

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file; raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
