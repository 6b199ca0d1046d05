"""Restartable writes to a partitioned Parquet dataset: an interrupted job can safely be rerun.

The dataset is plain, Hive-partitioned Parquet that any tool can read. Concurrent writers are not supported.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Sequence
from enum import StrEnum
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    lit,
    octet_length,
    regexp_count,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.schemas import TEXT, build_schema
from threatlens.sources.locations import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    Location,
    PathLike,
    is_hidden,
)
from threatlens.sources.tables import empty_table
from threatlens.sources.workspace import materialize

# Maximum number of partitions to list in a predicate; above this, a semi join is used.
MAX_LISTED_PARTITIONS = 10_000

MAX_FOLDER_NAME_BYTES = 255

Audit = TypeVar("Audit")

_REDO = "_redo"
_APPLIED = "_APPLIED"
_APPROVED = "approved"
_EDITION = "_EDITION"
_ALL_COLUMNS = "_common_metadata"
# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatasetState(StrEnum):
    ABSENT = "absent"
    UNFINISHED = "unfinished"
    COMPLETE = "complete"


class DatasetError(RuntimeError):
    """Raised when a dataset can't be read or written as requested."""


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join on ``join_keys`` using null-safe equality."""
    conditions = [
        col(f"mine.{name}").eqNullSafe(col(f"theirs.{name}")) for name in join_keys
    ]
    return left.alias("mine").join(
        right.select(*join_keys).alias("theirs"), conditions, how
    )


class PartitionedDataset:
    """A Parquet dataset with a declared schema, partitioned by the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def state(self) -> DatasetState:
        """Return whether the dataset exists and whether its last write completed."""
        if self.root.is_committed():
            return (
                DatasetState.UNFINISHED
                if self._stopped_rewrites()
                else DatasetState.COMPLETE
            )
        return DatasetState.UNFINISHED if self.root.names() else DatasetState.ABSENT

    def require_complete(self) -> None:
        state = self.state()
        if state != DatasetState.COMPLETE:
            raise DatasetError(f"the dataset at {self.root.path} is {state}")

    def read(self) -> DataFrame:
        """Read a complete dataset, with partition columns in their declared position and type."""
        self.require_complete()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.root.path)
            .select(*self.schema.names)
        )

    def stored_columns(self) -> list[str]:
        """Return the data and partition columns in storage, or the declared columns if there is no data."""
        if all(is_hidden(name) for name in self.root.names()):
            return self.schema.names
        return (
            self.spark.read.option("mergeSchema", True).parquet(self.root.path).columns
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, pruning all others."""
        partitions = rows.select(*self.partition_by).distinct()
        partition_values = partitions.take(MAX_LISTED_PARTITIONS + 1)
        if len(partition_values) > MAX_LISTED_PARTITIONS:
            return null_safe_filter_join(
                self.read(), partitions, self.partition_by, "left_semi"
            )
        return self.read().filter(
            _partition_predicate(self.partition_by, partition_values)
        )

    def edition(self) -> str:
        """Return a version ID that changes whenever the whole dataset is replaced."""
        return (
            (self.root / _EDITION).read_text()
            if (self.root / _EDITION).exists()
            else "first"
        )

    def replace(
        self, rows: DataFrame, audit: Callable[[DataFrame], Audit] | None = None
    ) -> Audit | None:
        """Replace the whole dataset with ``rows`` using write-audit-publish, and return the result of ``audit``.

        The previous version is untouched until ``rows`` are fully staged and ``audit`` returns without
        raising. It is then moved to a hidden sibling directory, where it can be restored or left to
        expire. A target directory with unrelated content is rejected.
        """
        self.root.require_only(
            f"{self.partition_by[0]}=", _REDO, _EDITION, _ALL_COLUMNS
        )
        self._require_storable(rows)
        self._finish_swap()
        version = uuid4().hex
        staged = PartitionedDataset(
            self.spark,
            self._editions / f"staged-{version}",
            self.schema,
            self.partition_by,
        )
        staged._write(rows.select(*self.schema.names), "error", {})
        audit_result = audit(staged.read()) if audit else None
        (staged.root / _EDITION).write_text(version)
        staged.root.rename_to(self._editions / _APPROVED)
        self._finish_swap()
        return audit_result

    def recover(self) -> None:
        """Complete an interrupted replacement or partition rewrite. Redo copies are kept and marked as applied."""
        self._finish_swap()
        for redo_dir in self._stopped_rewrites():
            self._apply(redo_dir)

    def declare_columns(self) -> None:
        """Write Parquet's ``_common_metadata`` file to tell readers that some files have the full schema."""
        buffer = pa.BufferOutputStream()
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        pq.write_table(to_arrow_schema(data_schema).empty_table(), buffer)
        (self.root / _ALL_COLUMNS).write_bytes(buffer.getvalue().to_pybytes())

    def has_declared_columns(self) -> bool:
        return (self.root / _ALL_COLUMNS).exists()

    def open_for_writing(self) -> None:
        """Initialize an empty dataset if needed and recover interrupted rewrites. Raises on uncommitted data."""
        if not self.root.is_committed():
            if not all(is_hidden(name) for name in self.root.names()):
                raise DatasetError(
                    f"the dataset at {self.root.path} is {DatasetState.UNFINISHED}"
                )
            (self.root / SUCCESS_MARKER).write_text()
        self.recover()

    def insert_new(self, rows: DataFrame, key: str) -> None:
        """Append the rows whose unique ``key`` isn't in their partition yet. Existing files are not rewritten."""
        self.open_for_writing()
        existing = self.read_partitions_of(rows).filter(_key_range_predicate(rows, key))
        self._append(rows.join(existing.select(key), key, "left_anti"))

    def upsert(self, rows: DataFrame, key: str) -> None:
        """Upsert ``rows`` on a unique, non-null ``key``.

        New keys are appended and unchanged rows skipped, so the cost scales with the size of ``rows``.
        Only partitions that contain an outdated row are rewritten.
        """
        self.open_for_writing()
        self._require_storable(rows)
        row_struct = struct(*self.schema.names)
        existing = (
            self.read()
            .filter(_key_range_predicate(rows, key))
            .select(key, row_struct.alias("stored"))
        )
        joined = rows.join(existing, key, "left")
        is_new = col("stored").isNull()
        is_changed = ~is_new & (col("stored") != row_struct)
        ((new_count, changed_count),) = joined.agg(
            count_if(is_new), count_if(is_changed)
        ).collect()
        if changed_count:
            outdated = joined.filter(is_changed).select(
                *[f"stored.{name}" for name in (key, *self.partition_by)]
            )
            outdated = materialize(outdated, "outdated-rows")
            flags = outdated.select(key, lit(True).alias("superseded"))
            self._rewrite(
                self.read_partitions_of(outdated)
                .join(flags, key, "left")
                .fillna({"superseded": False})
            )
            self.insert_new(rows, key)
        elif new_count:
            self._append(rows.join(existing.select(key), key, "left_anti"))

    def rewrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` belong to. ``rows`` may be derived from those partitions."""
        self.open_for_writing()
        self._rewrite(rows.withColumn("superseded", lit(False)))

    @property
    def _editions(self) -> Location:
        return self.root.beside("editions")

    def _finish_swap(self) -> None:
        if (approved := self._editions / _APPROVED).exists():
            if self.root.exists():
                self.root.rename_to(self._editions / f"replaced-{uuid4().hex}")
            approved.rename_to(self.root)

    def _require_storable(self, rows: DataFrame) -> None:
        """Reject string partition values that are too long for a directory name or would be read back as null."""
        for name in (
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ):
            dir_name_bytes = (
                len(name)
                + 1
                + octet_length(name)
                + 2 * regexp_count(name, lit(_PARTITION_ESCAPE_PATTERN))
            )
            is_invalid = (dir_name_bytes > MAX_FOLDER_NAME_BYTES) | (
                col(name) == _NULL_PARTITION
            )
            if (
                value := rows.filter(is_invalid).agg(F.min(name)).first()[0]
            ) is not None:
                raise DatasetError(
                    f"the {name} {value[:400]!r} can't name a partition of {self.root.path}"
                )

    def _rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions of ``rows`` from a redo copy, dropping rows flagged as ``superseded``.

        Spark replaces a partition in two steps, so a failure between them would lose data. The redo copy
        is kept until every partition is replaced, so that :meth:`recover` can retry the overwrite.
        """
        with (self.root / _REDO).temporary_child() as redo_dir:
            rows.select(*self.schema.names, "superseded").write.options(
                **SUCCESS_MARKER_OPTIONS
            ).parquet((redo_dir / "rows").path)
            self._apply(redo_dir)

    def _apply(self, redo_dir: Location) -> None:
        """Apply a redo copy using its own schema, since the job that wrote it may have had more columns."""
        redo_rows = self.spark.read.parquet((redo_dir / "rows").path)
        current = redo_rows.filter(~col("superseded")).drop("superseded")
        self._write(current, "overwrite", {"partitionOverwriteMode": "dynamic"})
        if not redo_rows.filter("superseded").isEmpty():
            partition_cols = [
                col(name).cast(TEXT).alias(name) for name in self.partition_by
            ]
            partitions = redo_rows.groupBy(*partition_cols).agg(
                every("superseded").alias("emptied")
            )
            for partition in (
                partitions.filter("emptied")
                .drop("emptied")
                .fillna(_NULL_PARTITION)
                .toLocalIterator()
            ):
                self._overwrite_with_nothing(partition.asDict())
        (redo_dir / _APPLIED).write_text()

    def _overwrite_with_nothing(self, partition: dict[str, str]) -> None:
        """Truncate a partition with a static overwrite, since a dynamic overwrite skips partitions with no rows."""
        empty_df = empty_table(self.spark, self.schema).drop(*partition)
        view = f"dataset_{uuid4().hex}"
        view_schema = build_schema(empty_df.schema, **dict.fromkeys(partition, TEXT))
        self.spark.read.schema(view_schema).parquet(self.root.path).createTempView(view)
        spec = ", ".join(f"{name} = :{name}" for name in partition)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({spec}) TABLE {{rows}}",
                partition,
                rows=empty_df,
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def _stopped_rewrites(self) -> list[Location]:
        redo_dirs = [self.root / _REDO / name for name in (self.root / _REDO).names()]
        return [
            redo
            for redo in redo_dirs
            if (redo / "rows").is_committed() and not (redo / _APPLIED).exists()
        ]

    def _append(self, rows: DataFrame) -> None:
        # With the default attempt ID of 0, Hadoop would also commit task output left by an interrupted append.
        options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
        self._write(rows.select(*self.schema.names), "append", options)

    def _write(self, rows: DataFrame, mode: str, options: dict[str, object]) -> None:
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        rebalanced = rows.hint("rebalance", *self.partition_by)
        rebalanced.write.options(**SUCCESS_MARKER_OPTIONS, **options).parquet(
            self.root.path, mode, self.partition_by
        )


def _partition_predicate(columns: Sequence[str], partitions: Sequence[tuple]) -> Column:
    """Build a predicate that matches exactly the given partitions, using only partition columns."""
    column = col(columns[0])
    subpartitions = defaultdict(list)
    for value, *rest in partitions:
        subpartitions[value].append(rest)
    if len(columns) == 1:
        return column.isin([value for value in subpartitions if value is not None]) | (
            column.isNull() & lit(None in subpartitions)
        )
    branches = [
        when(column.eqNullSafe(value), _partition_predicate(columns[1:], rest))
        for value, rest in subpartitions.items()
    ]
    return coalesce(*branches, lit(False))


def _key_range_predicate(rows: DataFrame, key: str) -> Column:
    """Build a min/max filter on ``key``. Keys follow arrival order, so Parquet statistics skip nearly all files."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return col(key).between(lit(min_key), lit(max_key))
