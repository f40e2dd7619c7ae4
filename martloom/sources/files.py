"""Read and write small metadata files on any file system available to the Spark session."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def read_file_tail(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Return the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = filesystem.open(hadoop_path)
    try:
        stream.seek(max(0, filesystem.getFileStatus(hadoop_path).getLen() - num_bytes))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def children(self, name: str) -> list[str]:
        """List the names in a subdirectory, if it exists, excluding hidden files and Spark marker files."""
        entries = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        return [
            child
            for entry in entries
            if (child := entry.getPath().getName())[0] not in "._"
        ]

    def extent(self, name: str) -> list[int]:
        """Return the file count and total bytes under ``name``, used to detect changes to append-only tables."""
        summary = self._fs.getContentSummary(self._child(name))
        return [summary.getFileCount(), summary.getLength()]

    def remove(self) -> None:
        """Recursively delete the directory. Intended only for scratch data created by the current run."""
        self._fs.delete(self._hadoop_path(self.uri), True)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} already exists")


class Journal:
    """An append-only log of JSON entries in a subdirectory, numbered sequentially from 1."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name

    def _file(self, sequence_number: int) -> str:
        return f"{self._name}/{sequence_number:010d}.json"

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses binary search to avoid listing a long journal."""
        low, high = 0, 1
        while self._folder.exists(self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(self._file(mid)) else (low, mid)
            )
        return low

    def read(self, sequence_number: int) -> Any:
        return self._folder.read_json(self._file(sequence_number))

    def add(self, sequence_number: int, entry: Any) -> None:
        """Write an entry. Raise ``FileExistsError`` if another writer already used ``sequence_number``."""
        self._folder.create_json(self._file(sequence_number), entry)
