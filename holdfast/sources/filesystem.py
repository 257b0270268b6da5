"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, matching the prefix of its files' ``_metadata.file_path``."""
        qualified = self._files.makeQualified(self._hadoop_path(self.root))
        return self._hadoop_path(qualified.toString()).toUri().toString()

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._hadoop_path(self.path(relative_path)))

    def names(self, relative_path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.path(relative_path)))
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path(relative_path))
        ).getLength()

    def create(self, relative_path: str, content: str | bytes = "") -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._files.create(self._hadoop_path(self.path(relative_path)), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
