"""Helpers for small metadata files on any file system Spark is configured to use."""

import json
import uuid
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or [] if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(
            self._path(path).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer has already created {path}")


def input_size_exceeds(df: DataFrame, n_bytes: int) -> bool:
    """Return whether the input files of `df` total more than `n_bytes`, without running a task."""
    sizes = (
        HadoopFileSystem(df.sparkSession, path).size(path)
        for path in map(unquote, df.inputFiles())
    )
    return any(running_total > n_bytes for running_total in accumulate(sizes))
