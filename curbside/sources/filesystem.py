"""Path operations on any file system Spark is configured for: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = str.maketrans(
    {character: "\\" + character for character in "\\*?[]{}"}
)


@dataclass(frozen=True)
class Location:
    """A file or directory path accessible to all executors."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return self.uri.translate(_GLOB_CHARACTERS)

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def list_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(self._names())

    def any_entry(self) -> "Location | None":
        """Return an arbitrary directory entry, or None if there are no entries."""
        return next((self / name for name in self._names()), None)

    def read_text(self) -> str:
        with closing(self._filesystem.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._filesystem.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def rename(self, target: "Location") -> None:
        """Move this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a temporary path in this directory, hidden from Spark readers, to write to and then rename.

        The path is deleted on exit unless it has been renamed.
        """
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._filesystem.delete(temp_path._path, True)

    def _names(self) -> Iterator[str]:
        statuses = self._filesystem.listStatus(self._path) if self.exists() else []
        return (status.getPath().getName() for status in statuses)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _filesystem(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
