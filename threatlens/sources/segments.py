"""Append-only storage with atomic appends. Named appends are idempotent."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from threatlens.sources.locations import Location, PathLike

SEGMENTS, _INCOMING = "segments", "_incoming"


def day_name(days_ago: int = 0) -> str:
    """Return the directory name for a UTC day. It affects only the storage layout, never results."""
    return f"{datetime.now(UTC) - timedelta(days=days_ago):%Y%m%d}"


def glob_days_from(day: str) -> str:
    """Build a glob for ``day`` and all later days: an exact match, or a shared prefix followed by a greater digit."""
    later_patterns = [
        f"{day[:i]}[{int(digit) + 1}-9]*" for i, digit in enumerate(day) if digit != "9"
    ]
    return "{" + ",".join([day, *later_patterns]) + "}"


class SegmentStore:
    """Stores each append as one *segment*, the directory ``segments/DAY/WRITER/NAME``.

    A segment is written to a staging directory and then renamed into place, so concurrent writers
    don't conflict and readers never see a partial append.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = Location(spark, path)
        self.folder = self.root / SEGMENTS

    def add(
        self, write_fn: Callable[[str], object], writer: str, name: str | None = None
    ) -> tuple[Location, bool]:
        """Write a segment with ``write_fn`` unless ``name`` exists for this writer. Returns ``(segment, created)``."""
        for part in (writer, name or "unnamed"):
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", part):
                raise ValueError(f"{part!r} can't name a writer or a segment")
        if name and (existing := (self.folder / "*" / writer / name).matches()):
            return existing[0], False
        staging_dir = self.out_of_sight(write_fn)
        target = self.folder / day_name() / writer / (name or uuid4().hex)
        staging_dir.rename_to(target)
        return target, True

    def out_of_sight(self, write_fn: Callable[[str], object]) -> Location:
        """Call ``write_fn`` on a new staging directory, invisible to readers, and return its location."""
        staging_dir = self.root / _INCOMING / uuid4().hex
        write_fn(staging_dir.path)
        return staging_dir


class SegmentedTable(SegmentStore):
    """An append-only Parquet table stored as segments."""

    def append(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``rows``, idempotently if ``name`` is given, and return the stored segment's rows."""
        segment, _ = self.add(rows.write.parquet, "rows", name)
        return rows.sparkSession.read.schema(rows.schema).parquet(segment.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder.path, recursiveFileLookup=True)
