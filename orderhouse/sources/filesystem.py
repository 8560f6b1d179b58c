"""Folder listing and small-file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop configuration under ``prefix``, with the prefix stripped."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )


class Folder:
    """Hadoop ``FileSystem`` wrapper for a folder, for metadata only. Data goes through Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def resolved(self) -> str:
        """The physical path, which differs from ``location`` when a mount table is used."""
        ancestor = self._fs.makeQualified(self._path)
        while not self._fs.exists(ancestor):
            ancestor = ancestor.getParent()
        return (
            self._fs.resolvePath(ancestor).toString()
            + self.location[len(ancestor.toString()) :]
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries, including hidden ones."""
        return not (self.exists() and self._fs.listStatus(self._path))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if self.is_file() or not self._fs.mkdirs(self._path):
            raise NotADirectoryError(f"Cannot use {self.location} as a folder")

    def names(self) -> Iterator[str]:
        """Yield the names of entries visible to Spark, or nothing if the folder is missing."""
        if not self.exists():
            return
        for status in self._fs.listStatus(self._path):
            name = status.getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        matches = self._fs.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._new_path(self._path, name)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.location}/{name} exists already")
