"""Streaming jobs backfilled from the stored tables. Each query returns its job's final output.

Each job is stopped after every input batch and restarted from its checkpoint for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from threatlens.operators.log_quality import source_report
from threatlens.plans.modelling import fit_outcome_model
from threatlens.sources.feed import LiveFeed
from threatlens.sources.locations import Location
from threatlens.sources.segments import SegmentedTable
from threatlens.sources.snapshots import Snapshot
from threatlens.sources.tables import read_line_table, read_table
from threatlens.sources.workspace import new_workspace_path
from threatlens.streaming import annotate, live_panel, logs, profiles
from threatlens.streaming.backfill import (
    DEFAULT_NUM_BATCHES,
    StartJob,
    backfill,
    replay_in_batches,
)
from threatlens.streaming.runtime import Run

_TABLE_ID_COLUMNS = {
    "raw_logs": "line_id",
    "live_events": "live_id",
    "attack_sessions": "session_id",
}


def _backfill(
    spark: SparkSession, data_dir: str, table: str, start_job: StartJob
) -> None:
    read = read_line_table if table == "raw_logs" else read_table
    backfill(
        read(spark, data_dir, table),
        start_job,
        new_workspace_path(spark, "backfill"),
        _TABLE_ID_COLUMNS.get(table),
    )


def stream_normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log lines in follow mode and return the feed events with their source line IDs."""
    feed = LiveFeed(spark, new_workspace_path(spark, "feed"))
    trace = SegmentedTable(spark, new_workspace_path(spark, "log-events"))
    _backfill(
        spark,
        data_dir,
        "raw_logs",
        lambda lines, run: logs.follow_logs(lines, feed, run, trace=trace),
    )
    return trace.read()


def _create_feed_and_panel(
    spark: SparkSession,
) -> tuple[LiveFeed, live_panel.LivePanel]:
    return LiveFeed(spark, new_workspace_path(spark, "feed")), live_panel.LivePanel(
        spark, new_workspace_path(spark, "panel")
    )


def monitor_logs_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into the existing feed and return the live panel metrics."""
    feed, panel = _create_feed_and_panel(spark)
    feed.append(read_table(spark, data_dir, "live_events"))
    _backfill(
        spark,
        data_dir,
        "raw_logs",
        lambda lines, run: logs.monitor_logs(lines, feed, panel, run),
    )
    return panel.figures.read()


def monitor_mixed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON and text logs together, then report line ingestion outcomes and feed events per sensor."""
    (feed, panel), audit = _create_feed_and_panel(spark), logs.LogIngestionAudit(
        spark, new_workspace_path(spark, "accounts")
    )
    json_lines, text_lines = (
        read_line_table(spark, data_dir, name).withColumn("table", lit(name))
        for name in ("raw_logs", "text_logs")
    )

    def start_job(lines: DataFrame, run: Run) -> list[StreamingQuery]:
        return logs.monitor_logs(
            lines, feed, panel, run, with_text=True, accounts=audit
        )

    backfill(
        json_lines.union(text_lines),
        start_job,
        new_workspace_path(spark, "backfill"),
        "line_id",
    )
    return source_report(audit.counts.read(), feed.read())


def monitor_external_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files written by external tools and return the 15 latest events with the four live metrics."""
    (feed, panel), run = _create_feed_and_panel(spark), Run(
        new_workspace_path(spark, "checkpoint")
    )
    lines = read_table(spark, data_dir, "feed_lines")
    staging_dir = Location(spark, new_workspace_path(spark, "waiting"))
    for _ in replay_in_batches(
        lines, staging_dir, feed.root, "line_id", DEFAULT_NUM_BATCHES, text="line"
    ):
        live_panel.monitor_feed(feed, panel, run)
    return panel.read()


def stream_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the four live panel metrics over the full feed history."""
    summary = Snapshot(spark, new_workspace_path(spark, "summary"))
    _backfill(
        spark,
        data_dir,
        "live_events",
        lambda events, run: live_panel.start_summary_query(events, summary, run),
    )
    return summary.read()


def stream_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 15 latest events in the stream, taking late-arriving events into account."""
    recent_events = Snapshot(spark, new_workspace_path(spark, "recent"))
    _backfill(
        spark,
        data_dir,
        "live_events",
        lambda events, run: live_panel.start_recent_events_query(
            events, recent_events, run
        ),
    )
    return recent_events.read()


def stream_feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live panel metrics by hour and attack type, updating earlier hours when late events arrive."""
    path = new_workspace_path(spark, "hourly")
    _backfill(
        spark,
        data_dir,
        "live_events",
        lambda events, run: live_panel.start_hourly_metrics_query(events, path, run),
    )
    return live_panel.hourly_table(spark, path).read().drop("day")


def stream_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the event profile incrementally as security events arrive, avoiding a full recompute."""
    path = new_workspace_path(spark, "event-profile")
    _backfill(
        spark,
        data_dir,
        "security_events",
        lambda events, run: profiles.start_event_profile_query(events, path, run),
    )
    return profiles.profile_table(spark, path).read()


def stream_enrich_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live event with the historical loss and session metrics for its attack type."""
    incidents = read_table(spark, data_dir, "incidents")
    sessions = read_table(spark, data_dir, "attack_sessions")
    context = annotate.build_historical_context(incidents, sessions)
    path = new_workspace_path(spark, "enriched-events")
    _backfill(
        spark,
        data_dir,
        "live_events",
        lambda events, run: annotate.enrich_live_events(events, context, path, run),
    )
    return spark.read.parquet(path)


def stream_score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an outcome model, then use it to predict each incoming session's success probability."""
    model_path = new_workspace_path(spark, "outcome-model")
    output_path = new_workspace_path(spark, "scores")
    fit_outcome_model(read_table(spark, data_dir, "attack_sessions")).save(
        spark, model_path
    )
    _backfill(
        spark,
        data_dir,
        "attack_sessions",
        lambda sessions, run: annotate.score_live_sessions(
            sessions, model_path, output_path, run
        ),
    )
    return spark.read.parquet(output_path)
