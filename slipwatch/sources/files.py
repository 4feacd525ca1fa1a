"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the Hadoop FileSystem API, supporting any URI Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._path, name))

    def date_in_name_order(self) -> None:
        """Set increasing modification times so that a file stream reads the files in name order."""
        names = self.names()
        for mtime_ms, name in enumerate(
            names, start=int(time.time() * 1000) - len(names)
        ):
            self._fs.setTimes(self._hadoop_path(self._path, name), mtime_ms, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The destination must not exist."""
        src_path, dst_path = (
            self._hadoop_path(self._path, entry) for entry in (name, new_name)
        )
        self._fs.mkdirs(dst_path.getParent())
        if self.holds(new_name) or not self._fs.rename(src_path, dst_path):
            raise OSError(f"cannot rename {src_path} to {dst_path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name}")
