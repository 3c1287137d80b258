"""Folder operations on any Hadoop-compatible file system. This module never deletes data."""

import posixpath
import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(raw_path)
        self.path = self._root.toString()

    def is_file(self) -> bool:
        """Return whether the path points to a single file rather than a folder."""
        return self._files.isFile(self._root)

    def base_path(self) -> str:
        """Return the base for relative file paths: this path, or its parent if it is a file."""
        return (
            (self._root.getParent() if self.is_file() else self._root)
            .toString()
            .rstrip("/")
        )

    def uri_prefix(self) -> str:
        """Return the percent-encoded URI prefix shared by the files at this path."""
        return (
            self._hadoop_path(self.base_path() + "/").toUri().toString().rstrip("/")
            + "/"
        )

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        # Concatenate in the JVM: one Py4J call per name takes seconds once a table has thousands of batches.
        statuses = self._files.listStatus(self._child(subfolder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(posixpath.basename(path) for path in listing.split("\0") if path)

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._child(name))

    def make(self, name: str) -> None:
        """Create an empty subfolder."""
        if not self._files.mkdirs(self._child(name)):
            raise OSError(f"Cannot create {self.path}/{name}")

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Raise ``OSError`` rather than overwrite or merge into an existing destination."""
        if self.contains(new_name) or not self._files.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {self.path}/{old_name} to {new_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
