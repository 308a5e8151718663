"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(self.location).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path_class(self.location)).toString()

    def path(self, name: str) -> str:
        """Return the full path for use with Spark's readers and writers."""
        return f"{self.location}/{name}"

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._hadoop_path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        target_path = self._hadoop_path(name)
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a randomly named subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(name))
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(pattern)) or []
