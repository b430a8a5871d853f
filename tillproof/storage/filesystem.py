"""Small-file and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import suppress
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def move_once(self, target: Location) -> None:
        """Rename this path to ``target``, tolerating an earlier or concurrent rename by another process."""
        if not self.exists():
            return
        self._system.mkdirs(target._hadoop_path.getParent())
        with suppress(Py4JJavaError):
            self._system.rename(self._hadoop_path, target._hadoop_path)
        if not target.exists():
            raise OSError(f"{self.path} can't be renamed to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode("utf-8"))

    def publish_bytes(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was written by another run")


class TempDirectory(Location):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._system.cancelDeleteOnExit(self._hadoop_path)
        self._system.delete(self._hadoop_path, True)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to one that ``pyarrow.fs`` can open on an executor."""
    return quote(uri.replace("s3a://", "s3://", 1), safe="/:@")


def get_input_size_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size of a DataFrame's input files, or None if there are none or more than ``max_files``."""
    files = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    return sum(Location(df.sparkSession, unquote(uri)).size() for uri in files)
