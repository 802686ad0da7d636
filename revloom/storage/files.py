"""Small-file I/O on any file system available through the session's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = self._path_type(self._path, f"draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{name} already exists in {self.path}")
