"""Directory and small-file operations on any file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def escaped(self) -> str:
        """This path with glob metacharacters escaped, so that readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        glob_path = Location(self._spark, self.escaped) / pattern
        matches = self._system.globStatus(glob_path._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file at this path; fail if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`; fail if `target` already exists."""
        target.require_absent()
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a unique temporary path in this directory and delete it recursively on exit."""
        temp_path = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._system.delete(temp_path._path, True)

    @contextmanager
    def created_atomically(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this path if the block succeeds."""
        self.require_absent()
        with self.parent.temporary_child("_draft") as staging_path:
            yield staging_path
            staging_path.move_to(self)
