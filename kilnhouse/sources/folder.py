"""Small-file I/O on any file system Spark is configured for (HDFS, an object store or local disk)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.filesystem = self.hadoop_path().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def hadoop_path(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def create(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path())

    def holds(self, name: str) -> bool:
        return self.filesystem.exists(self.hadoop_path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.filesystem.exists(self.hadoop_path()):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.filesystem.listStatus(self.hadoop_path())
        )

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self.hadoop_path(f"_draft-{uuid.uuid4().hex}")
        target_path = self.hadoop_path(name)
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self.filesystem.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
