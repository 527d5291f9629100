"""Small-file I/O and directory listing on any file system that Spark is configured to access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system even if the path omits it."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether the file or folder `name` exists."""
        return self._files.exists(self._child(name))

    def holds_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self._files.isFile(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob, in ascending order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of `names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f"_pending/{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scanroom-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._made, True)
