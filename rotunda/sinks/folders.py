"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to, with the
same credentials.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a file system shared by the whole cluster."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def children(self) -> list[str]:
        """List the names of the entries in this directory."""
        fs, path = self.hadoop()
        return [entry.getPath().getName() for entry in fs.listStatus(path)]

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        fs, path = self.hadoop()
        _, temp_path = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft").hadoop()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another writer created {self.uri} first")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for this location."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
