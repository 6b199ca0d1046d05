"""Incrementally merge new data into stored datasets. Every merge is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, zeroifnull

from threatlens.functions.times import utc_day
from threatlens.operators.clean import clean_security_events
from threatlens.operators.enrich import enrich_incidents, join_event_profile
from threatlens.schemas import (
    DATE,
    EVENT_FIELDS,
    EVENT_METRIC_FIELDS,
    INT,
    LONG,
    TABLE_SCHEMAS,
    build_schema,
)
from threatlens.sources.enriched import (
    BOTH_IDS,
    HISTORY_ID,
    UPLOAD_ID,
    enriched_dataset,
)
from threatlens.sources.event_tallies import EventAggregates
from threatlens.sources.locations import PathLike, join_path
from threatlens.sources.partitioned import (
    PartitionedDataset,
    DatasetState,
    null_safe_filter_join,
)
from threatlens.sources.workspace import materialize


def _open_for_merge(spark: SparkSession, path: PathLike) -> PartitionedDataset:
    dataset = enriched_dataset(spark, path, BOTH_IDS)
    dataset.recover()
    dataset.require_complete()
    return dataset


def merge_incidents(
    uploaded: DataFrame, events: DataFrame, sessions: DataFrame, path: PathLike
) -> None:
    """Enrich uploaded incidents and upsert them by ``line_id`` into the published dataset."""
    dataset = _open_for_merge(uploaded.sparkSession, path)
    enriched = enrich_incidents(uploaded, events, sessions).withColumn(
        HISTORY_ID, lit(None).cast(LONG)
    )
    dataset.declare_columns()
    dataset.upsert(materialize(enriched, "enriched-upload"), UPLOAD_ID)


def open_late_event_ledger(spark: SparkSession, path: PathLike) -> PartitionedDataset:
    """Open the ledger of valid late events, deduplicated by ``line_id`` and tagged with their merge number."""
    return PartitionedDataset(
        spark,
        path,
        build_schema(EVENT_FIELDS, line_id=LONG, merge_no=LONG, year=INT),
        ["year"],
    )


def with_late_events(events: DataFrame, ledger_path: PathLike) -> DataFrame:
    """Union the security events with all late events merged so far."""
    ledger = open_late_event_ledger(events.sparkSession, ledger_path)
    on_time = events.select(*EVENT_FIELDS.names)
    return (
        on_time
        if ledger.state() == DatasetState.ABSENT
        else on_time.union(ledger.read().select(*EVENT_FIELDS.names))
    )


def merge_late_events(
    late_events: DataFrame, events: DataFrame, path: PathLike, ledger_path: PathLike
) -> None:
    """Merge late events into the event metrics of incidents with the same attack type and year.

    The metrics come from stored aggregates, updated incrementally with the ledger's new rows. ``events``
    is read only once per dataset version, to initialize them. A merge is safe to retry or resume, and
    only partitions whose metrics changed are rewritten.
    """
    spark = late_events.sparkSession
    dataset = _open_for_merge(spark, path)
    ledger = open_late_event_ledger(spark, ledger_path)
    ledger.open_for_writing()
    valid_late_events = clean_security_events(late_events)
    ledger.insert_new(
        valid_late_events.withColumn(
            "merge_no", lit(_get_last_merge_number(ledger) + 1).cast(LONG)
        ),
        UPLOAD_ID,
    )

    aggregates = EventAggregates(
        spark, join_path(ledger_path, "_tallies", dataset.edition())
    )
    last_merge_no = _get_last_merge_number(ledger)
    if last_aggregated_batch := aggregates.totals.latest_batch():
        pending_events = (
            ledger.read()
            .filter(col("merge_no") > int(last_aggregated_batch))
            .select(*EVENT_FIELDS.names)
        )
    else:
        pending_events = with_late_events(events, ledger_path)
    aggregates.add(clean_security_events(pending_events), str(last_merge_no))
    profile = materialize(aggregates.profile_of(valid_late_events), "event-profile")
    # Safe to broadcast: the profile has at most one row per known attack type and four-digit year.
    stale_rows = null_safe_filter_join(
        dataset.read_partitions_of(profile),
        broadcast(profile),
        profile.columns,
        "left_anti",
    )
    rows_to_rewrite = dataset.read_partitions_of(stale_rows)
    (id_counts,) = rows_to_rewrite.agg(
        *[count(name).alias(name) for name in BOTH_IDS]
    ).collect()
    if populated_id_columns := [name for name in BOTH_IDS if id_counts[name]]:
        refreshed = join_event_profile(
            rows_to_rewrite.drop(*EVENT_METRIC_FIELDS.names), profile
        )
        enriched_dataset(spark, path, populated_id_columns).rewrite_partitions(
            refreshed
        )


def _get_last_merge_number(ledger: PartitionedDataset) -> int:
    return ledger.read().agg(zeroifnull(F.max("merge_no"))).first()[0]


def feed_history(spark: SparkSession, path: PathLike) -> PartitionedDataset:
    """Open the feed archive, partitioned by UTC event date."""
    return PartitionedDataset(
        spark,
        path,
        build_schema(TABLE_SCHEMAS["live_events"], event_day=DATE),
        ["event_day"],
    )


def archive_feed(live_events: DataFrame, path: PathLike) -> None:
    """Insert events that aren't archived yet. Late events go to their own date partition, which keeps its rows."""
    dated_events = live_events.withColumn("event_day", utc_day(col("ts")))
    feed_history(live_events.sparkSession, path).insert_new(dated_events, "live_id")
