"""Path utilities backed by the session's Hadoop file systems, so jobs work the same locally and on a cluster."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

PathLike = str | os.PathLike

SUCCESS_MARKER = "_SUCCESS"
_SPARK_MARKERS = (SUCCESS_MARKER, "_temporary", "spark-staging-")

# Some clusters disable the _SUCCESS marker, but it is needed to distinguish committed writes from interrupted ones.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Split a file stream's backlog into several micro-batches, so that a failure reprocesses only one of them.
BOUNDED_BATCH_OPTIONS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 16 * 2**30}

# By default, a file stream silently skips files over a week older than the newest one it has seen.
# That is safe for files this library writes in place, but not for files delivered by external tools.
ALL_FILES_OPTIONS = BOUNDED_BATCH_OPTIONS | {"maxFileAge": "36500d"}


def join_path(path: PathLike, *parts: str) -> str:
    """Join ``parts`` onto ``path``, which may be a URI."""
    return "/".join([os.fspath(path).rstrip("/"), *parts])


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files and directories with this name."""
    return name.startswith(("_", "."))


class Location:
    """A file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = os.fspath(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, join_path(self.path, name))

    def __fspath__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers and writers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_committed(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matches(self) -> list[Location]:
        """Expand this path as a glob pattern and return the matching locations."""
        return [
            Location(self.spark, entry.getPath().toString())
            for entry in self._files.globStatus(self._path) or []
        ]

    def beside(self, suffix: str) -> Location:
        """Return the hidden sibling path ``_<name>.<suffix>``."""
        qualified_path = self._files.makeQualified(self._path)
        return Location(
            self.spark,
            join_path(
                qualified_path.getParent().toString(),
                f"_{qualified_path.getName()}.{suffix}",
            ),
        )

    def require_only(self, *prefixes: str) -> None:
        """Guard an overwrite by raising if any entry matches neither ``prefixes`` nor Spark's own markers."""
        unexpected_names = [
            name
            for name in self.names()
            if not name.lstrip(".").startswith(prefixes + _SPARK_MARKERS)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{self.path} holds {unexpected_names[0]!r}, which is no output of this job"
            )

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def write_text(self, text: str = "") -> None:
        """Write a small metadata file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small metadata file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Yield a unique temporary subdirectory path and delete it when the block succeeds.

        On failure, the directory is retained for recovery or inspection.
        """
        temp_dir = self / uuid4().hex
        yield temp_dir
        self._files.delete(temp_dir._path, True)
