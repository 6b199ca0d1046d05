"""Incremental updates to the event profile, without rescanning past events or using streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threatlens.operators.clean import clean_security_events
from threatlens.operators.enrich import EVENT_GROUP_KEYS, EVENT_PROFILE_INPUT_COLUMNS
from threatlens.schemas import EVENT_METRIC_FIELDS, INT, TEXT, build_schema
from threatlens.sources.event_tallies import EventAggregates
from threatlens.sources.locations import PathLike, join_path
from threatlens.sources.partitioned import PartitionedDataset
from threatlens.sources.workspace import cached
from threatlens.streaming.runtime import Run


def profile_table(spark: SparkSession, path: PathLike) -> PartitionedDataset:
    """Return the event profile dataset, which has one row per partition."""
    return PartitionedDataset(
        spark,
        path,
        build_schema(build_schema(attack_type=TEXT, year=INT), EVENT_METRIC_FIELDS),
        EVENT_GROUP_KEYS,
    )


def start_event_profile_query(
    events: DataFrame, path: PathLike, run: Run
) -> StreamingQuery:
    """Maintain the profile of all security events so far in the table at ``path``.

    Sums and addresses are stored as tables in the checkpoint directory. Each batch upserts the affected groups.
    """

    def upsert(batch_df: DataFrame, batch_id: str) -> None:
        aggregates = EventAggregates(
            batch_df.sparkSession, join_path(run.checkpoint, "tallies")
        )
        with cached(batch_df):
            aggregates.add(batch_df, batch_id)
            profile_table(batch_df.sparkSession, path).rewrite_partitions(
                aggregates.profile_of(batch_df)
            )

    return run.each_batch(
        clean_security_events(events).select(*EVENT_PROFILE_INPUT_COLUMNS), upsert
    )
