"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``. It never deletes or overwrites."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        jvm = spark._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(jvm, "org.apache.commons.io.IOUtils")
        self._utilities = getattr(jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(jvm, "org.apache.commons.lang3.ArrayUtils")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the ``name=value`` partition paths matching a glob, relative to ``directory``."""
        if not pattern:
            return [""]
        statuses = self._system.globStatus(self._path(f"{directory}/{pattern}"))
        # Fetch all paths as a single {a,b} string to avoid a Py4J round trip per entry.
        joined_paths = self._arrays.toString(self._utilities.stat2Paths(statuses))
        partition_regex = "/".join([r"\w+=[^/,}]+"] * len(pattern.split("/")))
        return re.findall(rf"/({partition_regex})[,}}]", joined_paths)

    def move(self, source: str, target: str) -> None:
        """Move a directory. This is a no-op if ``target`` exists or a concurrent move creates it."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            return
        self._system.mkdirs(target_path.getParent())
        # If the source is missing, some file systems raise an error and others return false.
        with suppress(Py4JJavaError):
            self._system.rename(self._path(source), target_path)
        if not self._system.exists(target_path):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(self._io.toByteArray(stream)).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
