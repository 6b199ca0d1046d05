"""Streaming queries that update the live panel as events arrive.

The panel covers the feed's whole history, so there is no watermark and late events are never dropped.
State is limited to one row per attack type, per hour and type, or per recent event shown.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions.times import utc_day
from threatlens.operators import live
from threatlens.plans.logs import LOG_WRITER
from threatlens.schemas import DATE, DOUBLE, FEED_FIELDS, LONG, TEXT, TIME, build_schema
from threatlens.session import side_by_side
from threatlens.sources.feed import LiveFeed, first_open_day
from threatlens.sources.locations import Location, PathLike, join_path
from threatlens.sources.partitioned import PartitionedDataset, null_safe_filter_join
from threatlens.sources.snapshots import Snapshot
from threatlens.sources.tables import empty_table
from threatlens.sources.workspace import cached
from threatlens.streaming.runtime import Run

FEED_METRICS = (
    "total_events",
    "log_events",
    "top_attack_type",
    "avg_severity",
    "success_pct",
    "latest_ts",
)


def start_summary_query(
    events: DataFrame, snapshot: Snapshot, run: Run
) -> StreamingQuery:
    """Publish :func:`~threatlens.operators.live.live_summary` of all events so far after each batch."""

    def publish(aggregates: DataFrame, batch: str) -> None:
        snapshot.publish(live.summarize_type_aggregates(aggregates), batch)

    return run.each_batch(
        live.aggregate_by_attack_type(events), publish, mode="complete"
    )


def start_recent_events_query(
    events: DataFrame,
    snapshot: Snapshot,
    run: Run,
    k: int = live.RECENT_EVENTS_LIMIT,
    key: str | None = "live_id",
) -> StreamingQuery:
    """Merge each batch into the snapshot of the ``k`` most recent events.

    With a ``key``, redelivered events are deduplicated. Without one, timestamp ties are
    broken by the other columns.
    """
    return run.each_batch(events, partial(_merge_recent, snapshot, k, key))


def _merge_recent(
    snapshot: Snapshot, k: int, key: str | None, arrived: DataFrame, batch: str
) -> None:
    if snapshot.includes(batch):
        return
    tiebreakers = [key] if key else FEED_FIELDS.names[1:]
    previous = snapshot.read()
    candidates = (
        arrived
        if previous is None
        else arrived.unionByName(previous.select(*arrived.columns))
    )
    if key:
        # Deduplication shuffles the whole batch, so only do it if the top k contains a duplicate.
        top_keys = (
            live.get_latest_rows(candidates, k, tiebreakers).select(key).collect()
        )
        if len(set(top_keys)) < len(top_keys):
            candidates = candidates.distinct()
    snapshot.publish(live.recent_events(candidates, k, tiebreakers), batch)


class LivePanel:
    """Snapshots of a feed's summary metrics (``figures``), their underlying aggregates and its ``recent`` events."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.figures, self.recent, self._tallies = (
            Snapshot(spark, join_path(path, name))
            for name in ("figures", "recent", "tallies")
        )

    def add(self, arrived: DataFrame, batch: str) -> None:
        """Idempotently merge a micro-batch of feed events into the panel."""
        with cached(arrived):
            merge_recent = partial(
                _merge_recent,
                self.recent,
                live.RECENT_EVENTS_LIMIT,
                None,
                arrived.drop("writer"),
                batch,
            )
            side_by_side(
                arrived.sparkSession,
                [merge_recent, partial(self._add_figures, arrived, batch)],
            )

    def read(self) -> DataFrame:
        """Return the most recent events, with the four feed-wide metrics added to each row."""
        metrics = self.figures.read().drop("log_events", "latest_ts")
        return self.recent.read().select(
            "*", inline(array(metrics.select(struct("*")).scalar()))
        )

    def _add_figures(self, arrived: DataFrame, batch: str) -> None:
        if not self._tallies.includes(batch):
            log_event_count = count_if(col("writer") == LOG_WRITER).alias("from_logs")
            aggregates = live.aggregate_by_attack_type(
                arrived, log_event_count, F.max("ts").alias("latest")
            )
            if (previous := self._tallies.read()) is not None:
                merge_exprs = [*map(F.sum, aggregates.columns[1:-1]), F.max("latest")]
                aggregates = (
                    aggregates.union(previous)
                    .groupBy("attack_type")
                    .agg(*merge_exprs)
                    .toDF(*aggregates.columns)
                )
            self._tallies.publish(aggregates, batch)
        totals = zeroifnull(F.sum("from_logs")).alias("log_events"), F.max(
            "latest"
        ).alias("latest_ts")
        self.figures.publish(
            live.summarize_type_aggregates(self._tallies.read(), *totals).select(
                *FEED_METRICS
            ),
            batch,
        )


def follow_feed(
    feed: LiveFeed,
    run: Run,
    start: Callable[[DataFrame, Run], StreamingQuery],
    **options: object,
) -> StreamingQuery:
    """Run a job over the feed's backlog, then keep it running if ``run`` has an interval.

    After the backlog run, every day that closed before it began is fully processed. A marker in the
    checkpoint directory records this, so those days' segments are never listed again.
    """
    marker_dir = Location(feed.spark, join_path(run.checkpoint, "open-from"))
    open_from = first_open_day()
    query = start(
        feed.stream(max(marker_dir.names(), default=None), **options),
        replace(run, interval=None),
    )
    query.awaitTermination()
    (marker_dir / open_from).make_folder()
    return start(feed.stream(open_from, **options), run) if run.interval else query


def monitor_feed(
    feed: LiveFeed, panel: LivePanel, run: Run, **options: object
) -> StreamingQuery:
    """Keep the panel up to date with the whole feed, including plain files written by other tools."""
    query = follow_feed(
        feed,
        run,
        lambda events, query_run: query_run.each_batch(events, panel.add),
        **options,
    )
    if not query.isActive and panel.figures.latest_batch() is None:
        panel.add(
            empty_table(feed.spark, build_schema(FEED_FIELDS, writer=TEXT)),
            "nothing-yet",
        )
    return query


def hourly_table(spark: SparkSession, path: PathLike) -> PartitionedDataset:
    """Return the dataset of metrics per hour and attack type, partitioned by UTC day."""
    schema = build_schema(
        hour_start=TIME,
        attack_type=TEXT,
        events=LONG,
        avg_severity=DOUBLE,
        success_pct=DOUBLE,
        day=DATE,
    )
    return PartitionedDataset(spark, path, schema, ["day"])


def start_hourly_metrics_query(
    events: DataFrame, path: PathLike, run: Run
) -> StreamingQuery:
    """Upsert the hourly metrics changed by each batch. Only the affected day partitions are rewritten."""

    def upsert(batch_df: DataFrame, _: str) -> None:
        table = hourly_table(batch_df.sparkSession, path)
        table.open_for_writing()
        with cached(batch_df.withColumn("day", utc_day(col("hour_start")))) as changed:
            unchanged = null_safe_filter_join(
                table.read_partitions_of(changed),
                changed,
                ["hour_start", "attack_type"],
                "left_anti",
            )
            table.rewrite_partitions(unchanged.unionByName(changed))

    return run.each_batch(live.hourly_metrics(events), upsert, mode="update")


def start_daily_history_query(
    feed: LiveFeed, path: PathLike, run: Run
) -> StreamingQuery:
    """Append feed events to Parquet, partitioned by UTC day. The checkpoint prevents duplicates without event IDs."""

    def start(events: DataFrame, query_run: Run) -> StreamingQuery:
        return query_run.append_parquet(
            events.withColumn("event_day", utc_day(col("ts"))), path, ["event_day"]
        )

    return follow_feed(feed, run, start)
