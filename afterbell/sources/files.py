"""File operations through the session's Hadoop FileSystem API, so they work on any storage that Spark can read."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches `pattern`."""
        return bool(self._files.globStatus((self / pattern)._path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match `pattern`."""
        matches = self._files.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files under this directory that match `pattern`."""
        return sum(
            match.getLen()
            for match in self._files.globStatus((self / pattern)._path) or []
        )

    def touch(self) -> None:
        """Create an empty file, along with any missing parent directories."""
        self._files.create(self._path).close()


class UniqueDirectory(StoragePath):
    """A new, uniquely named directory under `parent`. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the entry `name`, or the whole directory by default."""
        self._files.delete((self / name)._path, True)


def parse_partition_values(relative_path: str) -> tuple[str, ...]:
    """Parse the partition values from a Hive-style path of `column=value` segments."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in relative_path.split("/")
    )


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in name)
