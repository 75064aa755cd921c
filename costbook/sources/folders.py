"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, relative_path: str):
        return self._path_class(f"{self.location}/{relative_path}")

    def qualified(self) -> str:
        """Return the fully qualified URI, as required by tools other than Spark."""
        return self._files.makeQualified(self._path("")).toString()

    def create(self, relative_path: str = "") -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        path = self._path(relative_path)
        if not self._files.exists(path):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(path)]

    def read_text(self, relative_path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        path = self._path(relative_path)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{relative_path}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(relative_path)):
            raise OSError(f"could not publish {self.location}/{relative_path}")

    def create_temporary(self, relative_path: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        path = self._path(relative_path)
        if self._files.exists(path):
            raise FileExistsError(f"{self.location}/{relative_path}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
