"""Small-file I/O on Spark's configured file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFolder:
    """A directory accessed via the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(root).getFileSystem(hadoop_conf)
        self.root: str = self._file_system.makeQualified(
            self._hadoop_path(root)
        ).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._file_system.exists(self._hadoop_path(self.path(name)))

    def is_folder(self, name: str) -> bool:
        """Return whether the named entry is a directory."""
        return self._file_system.isDirectory(self._hadoop_path(self.path(name)))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted base names of all entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(
            self._hadoop_path(self.path(temp_name)), False
        )
        try:
            stream.write(content)
        finally:
            stream.close()
        self.finish(temp_name, name)

    def finish(self, temp_name: str, name: str) -> None:
        """Rename a newly written file or directory to its final name, which must not exist."""
        source, target = (
            self._hadoop_path(self.path(entry)) for entry in (temp_name, name)
        )
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(self.path(name))

    def _glob(self, pattern: str):
        qualified = self._hadoop_path(f"{escape_glob(self.root)}/{pattern}")
        return self._file_system.globStatus(qualified) or []
