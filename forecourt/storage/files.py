"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_named_files(
    df: DataFrame, spark: SparkSession, schema: StructType | str
) -> DataFrame | None:
    """Read the Parquet files listed in `file_path` (URIs as reported by Spark); return None if there are none.

    Only distinct paths are collected, so the driver holds no more than it listed when planning their scan.
    """
    file_uris = [row.file_path for row in df.select("file_path").distinct().collect()]
    # Escape special characters, since Spark's readers treat paths as glob patterns.
    paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in file_uris]
    return spark.read.schema(schema).parquet(*paths) if paths else None


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding hidden and temporary entries."""
        if not self.exists(folder):
            return []
        names = [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def rename(self, path: str, new_path: str) -> bool:
        """Rename `path` unless `new_path` already exists, and return whether the rename succeeded."""
        return not self.exists(new_path) and self._system.rename(
            self._path(path), self._path(new_path)
        )

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        self._system.deleteOnExit(self._path(folder))
