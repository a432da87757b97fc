"""Small-file I/O through the Hadoop FileSystem API, which works on any file system that Spark can write to."""

from __future__ import annotations

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import SparkSession

# Entries created by this application, keyed by directory. No other entries are ever deleted.
_own_entries: dict[str, set[str]] = defaultdict(set)


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def stamp(self) -> str:
        """Return a fingerprint of the directory or file (size and modification time) for change detection."""
        path = self._to_path(self.path)
        return f"{self._fs.getContentSummary(path).getLength()}-{self._fs.getFileStatus(path).getModificationTime()}"

    def size(self) -> int:
        """Return the size of the directory or file in bytes, or 0 if it does not exist."""
        path = self._to_path(self.path)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def exists(self) -> bool:
        """Return whether the path is an existing directory. A regular file returns False."""
        return self._fs.isDirectory(self._to_path(self.path))

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._to_path(self.path))
        ]

    def count_files(self) -> int:
        """Count the files in the directory recursively."""
        return self._fs.getContentSummary(self._to_path(self.path)).getFileCount()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def note_own(self, *names: str) -> None:
        """Record entries as created by this application, making them eligible for cleanup."""
        _own_entries[self.path].update(names)

    def remove_own(self, keeping: set[str]) -> None:
        """Delete the entries created by this application, except those in ``keeping``."""
        for name in sorted(_own_entries[self.path] - keeping):
            self._fs.delete(self._child(name), True)
            _own_entries[self.path].remove(name)


class TemporaryFolder(Folder):
    """A uniquely named temporary subdirectory, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/shelfcast-scratch-{uuid4().hex}")
        self._own = self._to_path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._own)
        self._fs.delete(self._own, True)
