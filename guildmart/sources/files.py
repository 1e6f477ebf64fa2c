"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, path: str, target: str) -> None:
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"could not rename {path} to {target}")

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file; fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named directory under ``parent``, deleted at the latest when the Spark application exits.

    These directories are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.name = f"scratch-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self.make_folder(self.path)
        self._system.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)
        self._system.cancelDeleteOnExit(self._path(self.path))
