"""Readers for raw CSV and log files from users and sensors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from threatlens.operators.logs import parse_json_records
from threatlens.operators.shaping import LookupTable
from threatlens.sources.locations import ALL_FILES_OPTIONS, PathLike, join_path
from threatlens.sources.workspace import materialize

DEFAULT_SOURCE = "custom"


def read_csv(
    spark: SparkSession,
    path: PathLike,
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files that share the same header. Missing and malformed values become null.

    Without a ``schema`` the types are inferred, at the cost of a second pass. A mismatched header
    is an error; use :func:`read_upload_lines` for files with different headers.
    """
    defaults = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "inferSchema": True,
        "timeZone": "UTC",
    }
    return spark.read.options(**defaults | options).csv(join_path(path), schema=schema)


def read_numbered_lines(
    spark: SparkSession, path: PathLike, first_id: int = 1
) -> DataFrame:
    """Read all text files under ``path`` as ``line_id, file_id, line_no, line``.

    IDs are sequential from ``first_id``, ordered by path and line; ``file_id`` is the ID of the file's first
    line. Large files are still read in splits: only the running total of split sizes needs a global sort.
    """
    raw_lines = spark.read.option("recursiveFileLookup", True).text(join_path(path))
    indexed_lines = raw_lines.select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines = materialize(indexed_lines, "text-lines")
    splits = lines.groupBy("split").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_id = F.sum("size").over(Window.orderBy("split")) + (first_id - 1)
    last_line_no = F.sum("size").over(
        Window.partitionBy("split.file_path").orderBy("split")
    )
    offsets = splits.withColumns(
        {
            "id_shift": last_id - col("last_place"),
            "no_shift": last_line_no - col("last_place"),
        }
    )
    return (
        LookupTable(offsets, "split")
        .add_to(lines, ["id_shift", "no_shift"], spread_by=["place"])
        .select(
            (col("place") + col("id_shift")).alias("line_id"),
            (col("id_shift") - col("no_shift") + 1).alias("file_id"),
            (col("place") + col("no_shift")).alias("line_no"),
            "line",
        )
    )


def read_upload_lines(
    spark: SparkSession, path: PathLike, dataset: str, first_id: int = 1
) -> DataFrame:
    """Read the CSV files of one ``dataset`` into the ``upload_lines`` schema. Their headers may differ."""
    lines = read_numbered_lines(spark, path, first_id)
    return lines.select(
        "line_id", "file_id", lit(dataset).alias("dataset"), "line_no", "line"
    )


def _as_log_lines(
    raw_lines: DataFrame, source: str | None, now: datetime | None = None
) -> DataFrame:
    return raw_lines.select(
        lit(source or DEFAULT_SOURCE).alias("source"),
        (current_timestamp() if now is None else lit(now)).alias("received_at"),
        col("value").alias("line"),
    )


def read_log_lines(
    spark: SparkSession,
    path: PathLike,
    source: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Read a sensor's log lines, tagging them with ``source`` and setting ``received_at`` to ``now``."""
    return _as_log_lines(
        spark.read.option("recursiveFileLookup", True).text(join_path(path)),
        source,
        now,
    )


def stream_log_lines(
    spark: SparkSession, log_dir: PathLike, source: str | None = None, **options: object
) -> DataFrame:
    """Stream log lines from files as they arrive in ``log_dir``. Files must be complete before they are moved there."""
    raw_lines = spark.readStream.options(**ALL_FILES_OPTIONS | options).text(
        join_path(log_dir)
    )
    return _as_log_lines(raw_lines, source)


def read_json_logs(
    spark: SparkSession, path: PathLike, source: str | None = None
) -> DataFrame:
    """Read the JSON objects in a sensor's log files into a variant ``record`` column. Other lines are skipped."""
    return parse_json_records(read_log_lines(spark, path, source))
