"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import copy
import io
import re

import pyarrow.parquet as pq
from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return _GLOB_SYNTAX.sub(r"\\\g<0>", path)


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._text = path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._new_path(child._text)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def children(self) -> set[str]:
        """Return the entry names in this directory, or an empty set if it does not exist."""
        return (
            self._names(self._fs.listStatus(self._path), 1) if self.exists() else set()
        )

    def find(self, pattern: str) -> set[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(self._text)}/{pattern}")
        )
        return self._names(matches, pattern.count("/") + 1)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def declare_schema(self, schema: StructType) -> None:
        """Write a Parquet summary file so a directory without data reads as an empty table."""
        metadata_path = self / "_common_metadata"
        if not metadata_path.exists():
            buffer = io.BytesIO()
            pq.write_metadata(to_arrow_schema(schema), buffer)
            metadata_path.write_bytes(buffer.getvalue())

    def move_to(self, target: HadoopPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self._text} to {target._text}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _names(self, statuses: JavaArray, depth: int) -> set[str]:
        # Concatenate in the JVM, as one Py4J call per entry is slow for years of daily partitions.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        joined_paths = path_seq.mkString("\n//")
        return {
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split("\n//")
            if path
        }
