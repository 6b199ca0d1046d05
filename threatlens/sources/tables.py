"""Helpers for reading input tables and creating small DataFrames from driver-side data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatlens.schemas import TABLE_SCHEMAS, require_columns
from threatlens.sources.locations import Location, PathLike, join_path


def table_location(spark: SparkSession, data_dir: PathLike, name: str) -> Location:
    """Return the location of the named table, either a Parquet file or a directory."""
    return Location(spark, join_path(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read ``NAME.parquet``, failing fast if it is missing or lacks a column of its declared schema."""
    df = spark.read.parquet(table_location(spark, data_dir, name).path)
    return require_columns(df, TABLE_SCHEMAS[name], name).select(
        *TABLE_SCHEMAS[name].names
    )


def read_optional_table(
    spark: SparkSession, data_dir: PathLike, name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet (e.g. a feed with no writes)."""
    exists = table_location(spark, data_dir, name).exists()
    return (
        read_table(spark, data_dir, name)
        if exists
        else empty_table(spark, TABLE_SCHEMAS[name])
    )


def ensure_min_partitions(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the default parallelism. Larger inputs aren't shuffled.

    Use this before work whose per-row cost far exceeds that of a shuffle, such as parsing or scoring.
    It is intended for scans: getting a plan's partition count executes any upstream shuffles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_line_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read a table of text lines with enough partitions to parse it in parallel."""
    return ensure_min_partitions(read_table(spark, data_dir, name), "line_id")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return create_small_dataframe(spark, [], schema)
