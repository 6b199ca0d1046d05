"""Run NumPy functions on size-bounded slices in Spark tasks, and materialize intermediate results."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.sources.locations import Location
from threatlens.sources.workspace import new_workspace_path

# Processing a slice takes about twenty times its size in temporary arrays.
SLICE_BYTES = 2**21
BROADCAST_BYTES = 2**24

_CODE_ARCHIVE = "threatlens-code.zip"
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
}

Columns = dict[str, object]


def ship_code(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, via the shared workspace."""
    sc = spark.sparkContext
    if any(name.endswith(_CODE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, new_workspace_path(spark, "code")) / _CODE_ARCHIVE
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns (lists, NumPy arrays or Arrow arrays)."""
    ship_code(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        yield from (
            pa.RecordBatch.from_pydict(columns, output_schema)
            for columns in func(batches)
        )
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each containing about :data:`SLICE_BYTES` of ``text``."""
    return map_batches(rows, lambda batches: map(func, text_slices(batches)), schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a dict of columns. The caller must bound the group size."""
    ship_code(groups.session)
    output_schema = arrow_schema(schema)

    def process_group(group):
        result = pa.Table.from_pydict(func(group), output_schema)
        if group.get_total_buffer_size() > SLICE_BYTES:
            release_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small Arrow batches and eager shuffle file cleanup for a step's final write.

    A multi-step job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    previous_conf = {
        name: spark.conf.get(name, None) for name in _LOW_RESOURCE_SETTINGS
    }
    for name, value in _LOW_RESOURCE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Materialize ``rows`` as a table in the shared workspace, so that it survives executor loss."""
    return _stored_at(
        new_workspace_path(rows.sparkSession, purpose), rows, rows_per_file
    )


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes tables in a temporary directory, which is deleted when the block exits."""
    with Location(
        spark, new_workspace_path(spark, purpose)
    ).temporary_child() as temp_dir:
        yield lambda rows: _stored_at((temp_dir / uuid4().hex).path, rows)


def _stored_at(path: str, rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    spark = rows.sparkSession
    with frugally(spark):
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast: at most :data:`BROADCAST_BYTES` as JSON."""
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def materialize_for_text_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` for a join with texts, broadcasting them if small enough to avoid shuffling the text."""
    df = stored(rows, purpose)
    return broadcast(df) if is_broadcastable(df) else df


def prefilter_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to the ids in ``rows`` with a broadcast semi join. No-op if they are too large to broadcast."""
    join_keys = stored(rows.select("doc_id").distinct(), "involved")
    return (
        texts.join(broadcast(join_keys), "doc_id", "left_semi")
        if is_broadcastable(join_keys)
        else texts
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``. Rows with a null key are all kept.

    The initial check for duplicates shuffles only the keys.
    """
    keyed_df = df.where(isnotnull(key))
    if keyed_df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    rows = keyed_df.select(struct("*").alias("row"))
    row = col("row")
    max_row = max_by(row, struct(row[order_col], row.cast("string"))).alias("row")
    return (
        rows.groupBy(row[key]).agg(max_row).select("row.*").union(df.where(isnull(key)))
    )


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_by_key` and excluding null ids."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), "text")
    ).where(isnotnull("doc_id"))
