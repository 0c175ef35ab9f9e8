"""Directory and small text file utilities for any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import ClassVar

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._new_path(self._location, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or ()

    @cached_property
    def _reader_classes(self):
        return getattr(self._jvm, "java.io.BufferedReader"), getattr(
            self._jvm, "java.io.InputStreamReader"
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def first_line(self, pattern: str) -> str | None:
        """Return the first line of the first file that matches a glob pattern, or None. Supports gzip."""
        matches = self._matches(pattern)
        if not matches:
            return None
        buffered_reader_cls, stream_reader_cls = self._reader_classes
        path = matches[0].getPath()
        with closing(self._files.open(path)) as raw_stream:
            is_gzipped = path.getName().endswith(".gz")
            stream = (
                getattr(self._jvm, "java.util.zip.GZIPInputStream")(raw_stream)
                if is_gzipped
                else raw_stream
            )
            with closing(
                buffered_reader_cls(stream_reader_cls(stream, "UTF-8"))
            ) as reader:
                return reader.readLine()

    def add_file(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job at the same time"
            )

    def set_file(self, name: str, text: str) -> None:
        """Create or overwrite a file. This is not atomic, so readers may see a partial write."""
        with closing(self._files.create(self._child(name), True)) as stream:
            stream.write(text.encode())

    def remove_file(self, name: str) -> None:
        """Delete a file that the caller created during this run."""
        self._files.delete(self._child(name), False)

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = self._add_folder(prefix)
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def staging_folder(self, prefix: str) -> Iterator[str]:
        """Yield the name of a new subdirectory, deleted on success and kept for recovery on failure."""
        name = self._add_folder(prefix)
        yield name
        self._files.delete(self._child(name), True)

    def _add_folder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        return name


class Journal:
    """A small metadata record stored as versioned JSON files, where the highest version is current.

    Entries are immutable, so the journal stays readable if a job fails at any point. A bookmark file points to
    a recent version, so opening the journal takes a bounded number of lookups. Each process cleans up only its
    own older entries. Entries from earlier runs are retained, and all but the latest can safely be expired.
    """

    _BOOKMARK = "bookmark"
    _BOOKMARK_EVERY = 16
    _own_entries: ClassVar[dict[str, deque[str]]] = defaultdict(deque)

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.version = self._bookmarked() or int(
            (self._folder.last_name("*.json") or "0").removesuffix(".json")
        )
        while self._folder.has(self._name(self.version + 1)):
            self.version += 1

    def current(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return (
            json.loads(self._folder.first_line(self._name(self.version)))
            if self.version
            else {}
        )

    def append(self, record: dict) -> None:
        """Commit ``record`` as the next version. Fails if another job has committed concurrently."""
        if self.version and not self._folder.has(self._name(self.version)):
            raise FileExistsError(
                f"{self._folder.path} was written by another job at the same time"
            )
        self._folder.add_file(
            self._name(self.version + 1), json.dumps(record, sort_keys=True)
        )
        self.version += 1
        own_entries = self._own_entries[self._folder.path]
        own_entries.append(self._name(self.version))
        if self.version % self._BOOKMARK_EVERY == 0:
            self._folder.set_file(self._BOOKMARK, self._name(self.version))
            while own_entries[0] <= self._name(self.version - self._BOOKMARK_EVERY):
                self._folder.remove_file(own_entries.popleft())

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:09}.json"

    def _bookmarked(self) -> int | None:
        """Return the bookmarked version, or None if the bookmark is missing, truncated or points to an expired entry."""
        name = self._folder.first_line(self._BOOKMARK) or ""
        return (
            int(name.removesuffix(".json"))
            if name.endswith(".json") and self._folder.has(name)
            else None
        )
