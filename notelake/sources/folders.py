"""Folder operations on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder of small marker files, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(path)
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._fs.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and path that Python tasks use to access this folder."""
        uri = self._location.toUri().toASCIIString()
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._location, name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self._location, f".{uuid4().hex}")
        final_path = self._hadoop_path(self._location, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class ManagedFolder(Folder):
    """A new, uniquely named folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
