"""Batch queries that read, append to, summarize, deduplicate and archive the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatlens.operators import live
from threatlens.plans.merges import archive_feed, feed_history
from threatlens.sources.feed import LiveFeed, parse_feed_lines
from threatlens.sources.tables import read_optional_table, read_table
from threatlens.sources.workspace import new_workspace_path
from threatlens.streaming.backfill import split_key_ranges


def _read_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_optional_table(spark, data_dir, "live_events")


def read_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV feed, which mixes 8-column and 13-column rows, into a single typed DataFrame."""
    return parse_feed_lines(read_optional_table(spark, data_dir, "feed_lines"))


def append_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append untagged events, then sensor events, to a new CSV feed using separate writers, and read it back."""
    events = _read_live_events(spark, data_dir)
    feed = LiveFeed(spark, new_workspace_path(spark, "feed"))
    feed.append(events.filter(col("source").isNull()), writer="untagged")
    feed.append(events.filter(col("source").isNotNull()), writer="sensors")
    return feed.read()


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, most frequent attack type, mean severity and success rate of the whole feed."""
    return live.live_summary(_read_live_events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent events."""
    return live.recent_events(_read_live_events(spark, data_dir))


def drop_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events replayed by a restarted writer."""
    return live.deduplicate_events(_read_live_events(spark, data_dir))


def live_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the attack type distributions of the live feed and the historical incidents."""
    return live.live_vs_history(
        _read_live_events(spark, data_dir), read_table(spark, data_dir, "incidents")
    )


def archive_feed_daily(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Archive the feed to Parquet in ``runs`` batches, retry the last one, and return the archive's daily metrics."""
    events = _read_live_events(spark, data_dir)
    path = new_workspace_path(spark, "feed-history")
    batch_filters = split_key_ranges(events, "live_id", runs)
    for batch_filter in [*batch_filters, batch_filters[-1]]:
        archive_feed(events.filter(batch_filter), path)
    return live.daily_metrics(feed_history(spark, path).read())
