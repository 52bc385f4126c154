"""Read and write small files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory identified by path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of ``name``."""
        return self._files.makeQualified(self._child(name)).toUri().toString()

    def list(self, name: str) -> list[str]:
        """Return the entry names in subdirectory ``name``, or an empty list if it is missing."""
        if not self._files.exists(self._child(name)):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.locate(name))

    def _child(self, name: str):
        return self._hadoop_path(self.locate(name))
