"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from hangarcast.session import session_defaults

PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which parallel file listing uses one task per core, not per path."""
    n_tasks = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {f"{PARTITION_DISCOVERY_PREFIX}.parallelism": n_tasks}
    )


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration.

    Supports any path that Spark can read, using the same credentials.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._address = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            self._address
        )
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._address

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._address}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that executors can open."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small directory; empty if it does not exist."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path, raising ``FileExistsError`` if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        parent_dir = self.hadoop_path.getParent().toString()
        temp_path = HadoopPath(self._spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
