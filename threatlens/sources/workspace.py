"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from threatlens.sources.locations import PathLike, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_workspace_root(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``, or the SparkContext's checkpoint directory.

    If neither is set, a local session falls back to a temporary directory. On a cluster this raises
    instead, because a temporary directory wouldn't be shared across executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threatlens-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current Spark application's workspace directory."""
    app_dir = f"threatlens-{spark.sparkContext.applicationId}"
    return join_path(get_workspace_root(spark), app_dir, f"{prefix}-{uuid4().hex}")


def write_and_read_back(rows: DataFrame, path: PathLike) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(join_path(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(join_path(path))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in the workspace so they can be reused without recomputation."""
    return write_and_read_back(rows, new_workspace_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
