"""Folder operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, with Spark's schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder doesn't exist."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def adopt(self, path: str) -> None:
        """Move a fully written folder into this one, so that its files appear atomically."""
        source = self._path_class(path)
        self._files.mkdirs(self._root)
        if not self._files.rename(source, self._entry(source.getName())):
            raise OSError(f"{path} could not be moved to {self.path}")

    def _entry(self, name: str):
        return self._path_class(self._root, name)


class TemporaryFolder(Folder):
    """A folder with a unique random name. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}_{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
