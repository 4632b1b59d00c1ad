"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_JOB_OUTPUT_PATTERN = re.compile(r"\.?(part-|_|spark-staging-)|(day|outcome)=")


class Location:
    """A path on the file system identified by its URI scheme, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _handle(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths(self._system.listStatus(self._handle))
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return self._paths(self._system.globStatus(self._handle))

    def _paths(self, file_statuses: JavaObject) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        # Join the paths in the JVM to fetch a long listing in a single Py4J call.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path for path in listing.split("\0") if path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._handle.suffix(".draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._handle):
            raise OSError(f"could not create {self.path}")


class OwnedFolder(Location):
    """A new, uniquely named directory that the run creating it can safely delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file named by ``first``, if given."""
        if first:
            self._system.delete((self / first)._handle, False)
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)


def safe_overwrite_writer(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer that overwrites a job's previous output at ``path``.

    Raise ``FileExistsError`` if it contains anything else, so a typo cannot delete unrelated files.
    """
    names = Location(df.sparkSession, path).names()
    unexpected_names = [name for name in names if not _JOB_OUTPUT_PATTERN.match(name)]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not the output of an earlier run: it holds {unexpected_names[0]}"
        )
    return df.write.format(file_format).mode("overwrite").option("path", path)
