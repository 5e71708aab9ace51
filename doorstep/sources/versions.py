"""Versioned output folders that become visible to readers only once fully written.

Overwriting a folder in place deletes the old data before the new data exists. Instead, each write
goes to a new folder and is committed with a marker file, so an interrupted job leaves the previous
output intact and a job can read the output that it is replacing. A process deletes only versions
that it wrote itself. Each path must have only one writer at a time.
"""

import re
import time
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-([a-z]+)")


class Version(NamedTuple):
    number: int
    kind: str
    path: str


_versions_written_by_process: defaultdict[str, deque[Version]] = defaultdict(deque)
"""Versions created by this process and not yet deleted, keyed by folder path, oldest first."""


class VersionedFolder:
    """A folder of versions, such as `00000003-snapshot`, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path, because a catalog would resolve a relative path differently.
        self.path = self._files.makeQualified(self._hadoop_path(path)).toString()

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for version in self.started():
            if self._files.exists(self._hadoop_path(version.path, _PUBLISHED_MARKER)):
                yield version

    def started(self) -> Iterator[Version]:
        """Yield all versions, including unpublished ones, newest first."""
        sorted_statuses = (
            self._files.globStatus(self._hadoop_path(self.path, "[0-9]*-*")) or []
        )
        for index in reversed(range(len(sorted_statuses))):
            name = sorted_statuses[index].getPath().getName()
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                yield Version(int(match[1]), match[2], f"{self.path}/{name}")

    @contextmanager
    def publishing(self, kind: str) -> Iterator[Version]:
        """Yield a new version to write to, and publish it unless the block raises."""
        last_version = next(self.started(), None)
        number = last_version.number + 1 if last_version else 1
        version = Version(number, kind, f"{self.path}/{number:08d}-{kind}")
        _versions_written_by_process[self.path].append(version)
        yield version
        self._files.create(
            self._hadoop_path(version.path, _PUBLISHED_MARKER), False
        ).close()

    def latest(self) -> Version:
        """Return the latest published version."""
        for version in self.published():
            return version
        raise FileNotFoundError(f"Nothing is published at {self.path}.")

    def age(self, version: Version) -> float:
        """Return the number of seconds since `version` was published."""
        marker = self._files.getFileStatus(
            self._hadoop_path(version.path, _PUBLISHED_MARKER)
        )
        return max(time.time() - marker.getModificationTime() / 1000, 0)

    def size(self, version: Version) -> int:
        """Return the total size of a version's files in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(version.path)
        ).getLength()

    def remove_own(self, before: Version) -> None:
        """Delete versions older than `before`, but only those written by this process."""
        own_versions = _versions_written_by_process[self.path]
        while own_versions and own_versions[0].number < before.number:
            self._files.delete(self._hadoop_path(own_versions.popleft().path), True)

    def notes(self, prefix: str) -> list[str]:
        """List the sidecar file names that start with `prefix`, with the prefix removed."""
        return self._names_after(self.path, prefix)

    def partition_value(self, version: Version, column: str) -> str:
        """Return the single value of a version's top-level partition column."""
        (value,) = self._names_after(version.path, f"{column}=")
        return value

    def add_note(self, name: str, text: str) -> None:
        """Write a small sidecar text file next to the versions, unless it already exists."""
        sidecar_path = self._hadoop_path(self.path, name)
        if not self._files.exists(sidecar_path):
            stream = self._files.create(sidecar_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def _names_after(self, folder: str, prefix: str) -> list[str]:
        statuses = self._files.globStatus(self._hadoop_path(folder, f"{prefix}*")) or []
        return [status.getPath().getName().removeprefix(prefix) for status in statuses]
