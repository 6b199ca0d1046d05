"""Read and write the published enriched incidents dataset, partitioned by attack type, then year."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from threatlens.schemas import (
    EVENT_METRIC_FIELDS,
    INCIDENT_FIELDS,
    LONG,
    SESSION_METRIC_FIELDS,
    build_schema,
)
from threatlens.sources.locations import PathLike
from threatlens.sources.partitioned import PartitionedDataset, DatasetState

PARTITION_COLUMNS = ("attack_type", "year")

# Rows from the incident table are keyed by incident_id; rows merged from uploads are keyed by line_id.
HISTORY_ID, UPLOAD_ID = BOTH_IDS = ("incident_id", "line_id")


def enriched_dataset(
    spark: SparkSession, path: PathLike, id_columns: Sequence[str] = (HISTORY_ID,)
) -> PartitionedDataset:
    """Return the dataset at ``path`` with the given ID columns. ID columns missing from a file are read as null."""
    schema = build_schema(
        build_schema(**dict.fromkeys(id_columns, LONG)),
        INCIDENT_FIELDS,
        EVENT_METRIC_FIELDS,
        SESSION_METRIC_FIELDS,
    )
    return PartitionedDataset(spark, path, schema, PARTITION_COLUMNS)


def write_enriched(
    enriched_df: DataFrame, path: PathLike, id_column: str = HISTORY_ID
) -> None:
    """Overwrite the dataset with ``enriched_df``, removing all partitions from previous runs."""
    enriched_dataset(enriched_df.sparkSession, path, [id_column]).replace(enriched_df)


def read_enriched(
    spark: SparkSession, path: PathLike, id_column: str = HISTORY_ID
) -> DataFrame:
    """Read the committed dataset. Filters on attack type and year use partition pruning.

    Once uploads have been merged, the dataset has both ID columns, with one populated per row.
    """
    merged_dataset = enriched_dataset(spark, path, BOTH_IDS)
    return (
        merged_dataset
        if merged_dataset.has_declared_columns()
        else enriched_dataset(spark, path, [id_column])
    ).read()


def read_enriched_with_origin(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the committed dataset with each row's ``origin`` ('history' or 'upload') and source ``record_id``."""
    df = enriched_dataset(spark, path, BOTH_IDS).read()
    origin = when(col(UPLOAD_ID).isNull(), "history").otherwise("upload")
    record_id = coalesce(UPLOAD_ID, HISTORY_ID)
    return df.select(origin.alias("origin"), record_id.alias("record_id"), "*").drop(
        HISTORY_ID, UPLOAD_ID
    )


def materialize_if_missing(
    spark: SparkSession, path: PathLike, build: Callable[[], DataFrame]
) -> DatasetState:
    """Write the result of ``build`` unless a complete dataset exists, and return the state before that write.

    An interrupted merge is completed first, because a rebuild would lose the merged rows.
    """
    dataset = enriched_dataset(spark, path)
    dataset.recover()
    previous_state = dataset.state()
    if previous_state != DatasetState.COMPLETE:
        dataset.replace(build())
    return previous_state
