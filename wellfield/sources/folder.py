"""Small-file access on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._path(self / subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self, name: str) -> None:
        self._files.delete(self._path(self / name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._path(self / name)
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self / name)


def read_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, such as a configuration file."""
    parent, separator, name = str(location).rpartition("/")
    return HadoopFolder(spark, parent or separator or ".").read_text(name)
