"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``. Return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string; one Py4J call per path would be slow for streams with many batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._handle)
        )
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .splitlines()
        )
        return [
            name for name in map(posixpath.basename, lines) if name.startswith(prefix)
        ]

    def numbers(self, partition_col: str) -> list[int]:
        """Return the integer values N of entries named ``<partition_col>=N``, in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{partition_col}=")
        )

    def read_text(self) -> str:
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        with closing(self._system.create(self._handle, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: Location) -> bool:
        """Atomically rename this path to ``target``. Return False without changes if ``target`` already exists."""
        if target.exists():
            return False
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return True

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new staging subdirectory that is hidden from readers and deleted on exit."""
        staging_dir = self / "_staging" / uuid.uuid4().hex
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._handle, True)

    def transient_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._system.deleteOnExit(temp_dir._handle)
        return temp_dir
