"""File and folder operations on any Hadoop-compatible file system that Spark uses."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def folders_below(self, folder: str, depth: int) -> list[str]:
        """Return the relative paths of the partition folders `depth` levels below `folder`."""
        paths = [folder]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self.names_in(path)
                if "=" in name
            ]
        return [path.removeprefix(f"{folder}/") for path in paths]

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging path under `parent`, deleted on exit unless renamed."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def transient_folder(self, parent: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the application exits."""
        folder = f"{parent}/intermediate-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder
