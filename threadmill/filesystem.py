"""Utilities for accessing small files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, for markers, manifests and other small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._new_path(self / name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._new_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._new_path(self / name))
        )

    def measure(self, name: str) -> tuple[int, int]:
        """Return the size in bytes and the number of part files of a subfolder written by Spark."""
        part_files = self._fs.globStatus(self._new_path(self / f"{name}/part-*"))
        return self._fs.getContentSummary(self._new_path(self / name)).getLength(), len(
            part_files
        )

    def move(self, name: str, target: str) -> None:
        """Move an entry within the same file system. ``target`` must not already exist."""
        target_path = self._new_path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._new_path(self / name), target_path
        ):
            raise OSError(f"{self / name} cannot be moved to {target}.")

    def read_text(self, name: str = "") -> str:
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._new_path(self / name), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a URI for tasks to pass to :func:`open_in_task`."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toString()


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._new_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def release(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and path, since Python workers cannot access the Hadoop client."""
    encoded_uri = re.sub(
        r"[^\x00-\x7f]+", lambda match: "%" + match[0].encode().hex("%"), uri
    )
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", encoded_uri))
