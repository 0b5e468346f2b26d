"""Filesystem operations that PySpark doesn't expose, for any Hadoop-compatible storage."""

import re
import uuid

from pyspark.sql import SparkSession


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which other filesystem clients resolve to the same location."""
        return self._store.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._store.exists(self._handle)

    def is_file(self) -> bool:
        return self.exists() and self._store.getFileStatus(self._handle).isFile()

    def is_empty_file(self) -> bool:
        return self.is_file() and self._store.getFileStatus(self._handle).getLen() == 0

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        path_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        statuses = (
            self._store.globStatus(path_cls(f"{literally(self.path)}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(x.getPath().toString().split("/")[-depth:]) for x in statuses
        )

    def file_names(self) -> list[str]:
        """List the file names in this directory, including hidden and empty files."""
        statuses = self._store.listStatus(self._handle)
        return [status.getPath().getName() for status in statuses if status.isFile()]

    def remove(self) -> None:
        """Recursively delete this directory. Only for scratch directories created by this run."""
        self._store.delete(self._handle, True)

    def read_text(self) -> str:
        stream = self._store.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. It must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._store.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def copy_to(self, target: "Location") -> None:
        """Stream a copy of this file to ``target``, which may be on another filesystem."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self._spark._jsc.hadoopConfiguration()
        file_util.copy(
            self._store, self._handle, target._store, target._handle, False, conf
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. ``target`` must not already exist."""
        if target.exists() or not self._store.rename(self._handle, target._handle):
            raise FileExistsError(
                f"{target.path} was written by another job in the meantime"
            )
