"""Helpers for directories and small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Storage:
    """Thin wrapper around the Hadoop FileSystem API for file operations other than DataFrame I/O."""

    def __init__(self, spark: SparkSession):
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        fs_path = self._hadoop_path(path)
        return fs_path.getFileSystem(self._configuration), fs_path

    def exists(self, path: str) -> bool:
        fs, fs_path = self._locate(path)
        return fs.exists(fs_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI for a path."""
        fs, fs_path = self._locate(path)
        return fs.makeQualified(fs_path).toUri().toString()

    def make_folder(self, path: str) -> None:
        fs, fs_path = self._locate(path)
        fs.mkdirs(fs_path)

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller named and created in this run."""
        fs, fs_path = self._locate(path)
        fs.delete(fs_path, True)

    def names_descending(self, folder: str, pattern: str) -> Iterator[str]:
        """Lazily yield direct child names matching a glob, in descending order. A missing folder yields nothing."""
        fs, glob = self._locate(f"{escape_glob(folder)}/{pattern}")
        sorted_statuses = fs.globStatus(glob) or []
        return (status.getPath().getName() for status in reversed(sorted_statuses))

    def read_bytes(self, path: str) -> bytes:
        fs, fs_path = self._locate(path)
        with closing(fs.open(fs_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, path: str, chunks: Iterable[str]) -> None:
        """Write a text file, overwriting it if it exists."""
        fs, fs_path = self._locate(path)
        with closing(fs.create(fs_path, True)) as stream:
            for chunk in chunks:
                stream.write(chunk.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, [text])
        fs, fs_path = self._locate(path)
        if fs.exists(fs_path) or not fs.rename(self._hadoop_path(temp_path), fs_path):
            raise FileExistsError(f"{path} has been written by another job.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally, since many APIs treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
