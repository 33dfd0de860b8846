"""Folder and marker file operations on any filesystem configured for Spark."""

import re
from itertools import takewhile

from pyspark.sql import SparkSession

MARKER_NAME_PATTERN = r"[A-Za-z0-9_.-]+"


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme, for use on any cluster node."""
        return self._files.makeQualified(self._root).toString()

    def fixed_depth(self) -> int:
        """Count the leading components of the absolute path that contain no glob wildcard."""
        parts = (
            self._files.makeQualified(self._root)
            .toUri()
            .getPath()
            .strip("/")
            .split("/")
        )
        return len(list(takewhile(re.compile(r"[^*?\[{]+").fullmatch, parts)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def has_data(self) -> bool:
        """Return whether the folder contains anything besides hidden files that Spark ignores."""
        entries = self._files.listStatusIterator(self._root)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def contains(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def markers_in(self, subfolder: str) -> list[str]:
        """Return the sorted marker names in a subfolder, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        # Fetch all names from the JVM as one string to avoid a Py4J round trip per entry.
        entries = self._files.listStatus(self._hadoop_path(self._root, subfolder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            re.findall(
                rf"/{re.escape(subfolder)}/({MARKER_NAME_PATTERN})(?:,|}}$)", listing
            )
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._hadoop_path(self._root, name), False).close()
