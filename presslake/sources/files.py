"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# HDFS rejects a rename onto an existing path, but the local file system does not.
_RENAME_LOCK = Lock()


class HadoopPath:
    """A file or directory, accessed through the Hadoop FileSystem API to support any URI scheme."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    @property
    def full_uri(self) -> str:
        """The fully qualified URI (scheme and absolute path), as required by non-Hadoop clients."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: HadoopPath) -> bool:
        """Atomically rename this path to ``target``. Return False if the target already exists."""
        with _RENAME_LOCK:
            if target.exists():
                return False
            renamed = self._files.rename(self._path, target._path)
        if not renamed and not target.exists():
            raise OSError(f"could not rename {self.uri} to {target.uri}")
        return renamed

    def write_once(self, name: str, df: DataFrame) -> HadoopPath:
        """Atomically write a Parquet table in this directory, if absent, and return its path."""
        target = self / name
        if not target.exists():
            staging_path = self / f"draft-{uuid4().hex}"
            df.write.parquet(staging_path.uri)
            staging_path.publish_as(target)
        return target


class TemporaryFolder(HadoopPath):
    """A new, uniquely named directory that is deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/presslake-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
