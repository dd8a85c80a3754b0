"""Utilities for small metadata files on any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        raw_path = self._new_path(str(location))
        self._fs = raw_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.location: str = self._path.toString()

    def resolve(self, name: str) -> str:
        """Return the full path of ``name``, resolving relative paths against this folder."""
        return self._new_path(self._path, name).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, self.resolve(name))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._new_path(self._path, name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the target already exists."""
        source, target = (
            self._new_path(self._path, entry) for entry in (name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"{self.resolve(name)} can't be renamed to {new_name}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Fails if the file already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._new_path(self._path, name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.resolve(name)} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that can be deleted with ``remove``.

    Args:
        until_exit: Also delete the folder on application exit. A folder nested in another temporary
            folder is deleted with its parent.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, until_exit: bool = True
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if until_exit:
            self.create()
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class NumberedFiles:
    """An append-only sequence of JSON files in a folder, numbered consecutively from 1."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def last_number(self) -> int:
        """Return the highest file number, or 0 if none. Uses binary search because streams add a file per batch."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low

    def read(self, number: int) -> Any:
        return self._folder.read_json(self._name(number))

    def create(self, number: int, content: Any) -> None:
        self._folder.create_json(self._name(number), content)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:08d}.json"
