"""Versioned snapshots of a small result that a stream republishes after every micro-batch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threatlens.sources.locations import Location, PathLike

_SLOTS = ("even", "odd")
_MARKER = "_PUBLISHED"


class _SnapshotVersion(NamedTuple):
    number: int
    batch: str


class Snapshot:
    """A double-buffered Parquet snapshot: the latest version stays intact while the next is written."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = Location(spark, path)

    def read(self) -> DataFrame | None:
        """Return the latest version, or ``None`` if nothing has been published."""
        latest = self._latest()
        return (
            None
            if latest is None
            else self.spark.read.parquet(self._slot(latest.number).path)
        )

    def includes(self, batch_id: str) -> bool:
        """Return whether this batch produced the latest version, to detect a replay after a restart."""
        return self.latest_batch() == batch_id

    def latest_batch(self) -> str | None:
        latest = self._latest()
        return None if latest is None else latest.batch

    def publish(self, df: DataFrame, batch_id: str) -> None:
        """Publish ``df`` as the next version. It may be derived from the latest version."""
        latest = self._latest()
        version = 0 if latest is None else latest.number + 1
        slot = self._slot(version)
        slot.require_only("part-", _MARKER)
        df.write.mode("overwrite").parquet(slot.path)
        (slot / f"{_MARKER}.{version}.{batch_id}").write_text()

    def _slot(self, version: int) -> Location:
        return self.root / _SLOTS[version % len(_SLOTS)]

    def _latest(self) -> _SnapshotVersion | None:
        names = [name for slot in _SLOTS for name in (self.root / slot).names()]
        markers = [name.split(".", 2) for name in names if name.startswith(_MARKER)]
        return max(
            (
                _SnapshotVersion(int(version), batch_id)
                for _, version, batch_id in markers
            ),
            default=None,
        )
