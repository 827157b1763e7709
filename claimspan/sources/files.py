"""Folder operations for publishing output on any Hadoop-compatible file system.

This module never deletes data. Replaced content is archived under ``_replaced`` in its folder.
"""

import uuid
from collections.abc import Iterable
from contextlib import ExitStack, closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession

REPLACED_DIR = "_replaced"
STAGING_DIR = "_staging"


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    @property
    def url(self) -> str:
        """The folder's fully qualified URI."""
        return self._fs.makeQualified(self._entry(".")).toString().rstrip("/")

    def is_same_as(self, other: "Folder") -> bool:
        """Return whether both folders resolve to the same URI."""
        return self.url == other.url

    def holds(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def children(self, name: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding marker and hidden files."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def create(self, name: str) -> None:
        """Create a folder, including any missing parents."""
        self._fs.mkdirs(self._entry(name))

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        with closing(self._fs.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Rename entries in order, rolling back the completed renames if one fails."""
        with ExitStack() as rollback:
            for name, new_name in moves:
                self.move(name, new_name)
                rollback.callback(self.move, new_name, name)
            rollback.pop_all()

    def set_aside(self, name: str, run_id: str | None = None) -> None:
        """Archive an entry under ``_replaced``, if it exists, so that its path can be reused."""
        if self.holds(name):
            self.move(name, f"{REPLACED_DIR}/{run_id or generate_run_id()}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
