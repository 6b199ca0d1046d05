"""Check that streaming jobs restarted after a failure produce the same results as the batch computation."""

import shutil
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_file_mtimes,
    table,
    collect_sorted_tuples,
    utc,
    write_tables,
)
from threatlens.operators import live, shaping
from threatlens.operators.clean import clean_security_events
from threatlens.operators.enrich import event_profile
from threatlens.operators.logs import normalize_logs
from threatlens.queries import streams, streams_sql
from threatlens.schemas import FEED_FIELDS
from threatlens.sources import segments
from threatlens.sources.feed import FEED_HEADER, LiveFeed
from threatlens.sources.segments import SegmentedTable
from threatlens.sources.snapshots import Snapshot
from threatlens.sources.tables import read_table
from threatlens.sources.text_files import stream_log_lines
from threatlens.streaming import live_panel, logs, profiles
from threatlens.streaming.backfill import backfill
from threatlens.streaming.runtime import Run


class CrashBeforeCommitRun(Run):
    """A run that fails after writing a micro-batch's output but before committing the batch."""

    def each_batch(self, stream_df, handler, mode="append"):
        def process_then_fail(batch_df, batch_name):
            handler(batch_df, batch_name)
            raise RuntimeError("stopped on purpose")

        return super().each_batch(stream_df, process_then_fail, mode)


def backfill_with_replays(df, start_query, work_dir, key=None):
    """Run a backfill in which every batch fails before commit and is then replayed."""

    def crash_and_restart(stream_df, run):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query(
                stream_df, CrashBeforeCommitRun(run.checkpoint)
            ).awaitTermination()
        return start_query(stream_df, run)

    backfill(df, crash_and_restart, work_dir / "backfill", key, deliveries=2)


def test_replayed_logs_are_written_to_feed_exactly_once(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "raw_logs")
    feed = LiveFeed(spark, tmp_path / "feed")
    trace = SegmentedTable(spark, tmp_path / "trace")
    backfill_with_replays(
        lines,
        lambda stream_df, run: logs.follow_logs(stream_df, feed, run, trace=trace),
        tmp_path,
    )
    assert_same_rows(trace.read(), normalize_logs(lines))
    assert_same_rows(
        feed.read(), normalize_logs(lines).drop("line_id").replace("", None, "source")
    )
    assert {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("feed/**/*.csv")
    } == {",".join(FEED_HEADER)}


def _build_log_records(*entries):
    return [
        {"source": source, "received_at": utc("2025-01-02 00:00:00"), "line": line}
        for source, line in entries
    ]


JSON_LINES = _build_log_records(
    (
        "ids",
        '{"message":"ransom","severity":9,"src_ip":"192.0.2.1","flow":{"bytes_toserver":1073741824}}',
    ),
    ("ids", '{"cut":'),
    ("", "{}"),
    ("mute", " "),
)
TEXT_LINES = _build_log_records(
    ("ids", "<134>Jan  1 08:00:00 gate filter: ddos src=192.0.2.1"), ("ids", "[1]")
)


def test_audit_counts_each_line_once_across_replays(spark, tmp_path):
    feed = LiveFeed(spark, tmp_path / "feed")
    audit = logs.LogIngestionAudit(spark, tmp_path / "accounts")
    start_ingestion = partial(
        logs.follow_logs, feed=feed, with_text=True, accounts=audit
    )
    lines = table(spark, "raw_logs", JSON_LINES + TEXT_LINES)
    backfill_with_replays(
        lines,
        lambda stream_df, run: start_ingestion(stream_df, run=run),
        tmp_path,
        "line_id",
    )
    assert collect_sorted_tuples(audit.counts.read()) == [
        (None, 1, 1, 0, 0, 0),
        ("ids", 4, 1, 1, 0, 2),
        ("mute", 1, 0, 0, 1, 0),
    ]
    assert collect_sorted_tuples(
        audit.quarantine.read().select("line_id", "reason")
    ) == [(2, "malformed"), (6, "non_object")]
    assert feed.read().count() == 3


def test_large_batch_is_split_into_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "PARSED_BYTES_PER_TASK", 10_000, raising=False)
    partition_sizes = []

    class PartitionRecordingAudit(logs.LogIngestionAudit):
        def enter(self, classified_df, batch_name):
            counts_df = (
                classified_df.selectExpr("spark_partition_id() AS part")
                .groupBy("part")
                .count()
            )
            partition_sizes.extend(
                count for _, count in collect_sorted_tuples(counts_df)
            )
            super().enter(classified_df, batch_name)

    feed = LiveFeed(spark, tmp_path / "feed")
    audit = PartitionRecordingAudit(spark, tmp_path / "accounts")
    # The log line is synthetic test data.
    lines = table(
        spark,
        "raw_logs",
        [{"source": "ids", "line": '{"alert": {"a": 1, "a": 2}}'}] * 400,
    ).coalesce(1)
    backfill(
        lines,
        lambda stream_df, run: logs.follow_logs(stream_df, feed, run, accounts=audit),
        tmp_path,
        "line_id",
        1,
    )
    assert (
        sum(partition_sizes) == feed.read().count() == 400
        and max(partition_sizes) <= 40
    )
    assert collect_sorted_tuples(audit.counts.read()) == [("ids", 400, 400, 0, 0, 0)]


def test_monitor_mixed_logs_returns_expected_metrics(spark, tmp_path, empty_dir):
    received_at = utc("2025-01-02 00:00:00")
    logged_at = utc("2025-01-01 08:00:00")
    data_dir = write_tables(tmp_path, raw_logs=JSON_LINES, text_logs=TEXT_LINES)
    assert collect_sorted_tuples(streams.monitor_mixed_logs(spark, data_dir)) == [
        (None, 1, 1, 0, 0, 0, "Malware", 5.0, 0.0, 0, received_at, received_at),
        ("ids", 4, 1, 1, 0, 2, "DDoS", 5.5, 1.0, 1, logged_at, received_at),
        ("mute", 1, 0, 0, 1, 0, None, None, None, 0, None, None),
    ]
    assert collect_sorted_tuples(streams.monitor_mixed_logs(spark, empty_dir)) == []


def test_panel_and_archive_process_file_and_segment_backlog_in_multiple_batches(
    spark, tmp_path
):
    feed = LiveFeed(spark, tmp_path / "feed")
    panel = live_panel.LivePanel(spark, tmp_path / "panel")
    feed.append(table(spark, "live_events", [{"severity": 1}]))
    for name in ("eight.csv", "seg", "segments.csv", "sensor/thirteen", "_hidden"):
        (tmp_path / "feed" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "feed" / name).write_text(
            "timestamp,a,b,c,d,e,f,g\n,,2,,,,,\n\n,,3,,,,,,,,,ids,\ncut,\n"
        )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        live_panel.monitor_feed(
            feed,
            panel,
            CrashBeforeCommitRun(tmp_path / "checkpoint"),
            maxBytesPerTrigger=1,
        )
    query = live_panel.monitor_feed(
        feed, panel, Run(tmp_path / "checkpoint"), maxBytesPerTrigger=1
    )
    assert len(query.recentProgress) >= 4
    assert_same_rows(
        panel.figures.read().drop("log_events", "latest_ts"),
        live.live_summary(feed.read()),
    )
    live_panel.start_daily_history_query(
        feed, tmp_path / "history", Run(tmp_path / "archived")
    )
    assert (
        spark.read.parquet(str(tmp_path / "history")).count()
        == panel.read().count()
        == feed.read().count()
        == 9
    )


def test_closed_day_directories_are_not_listed_again(spark, tmp_path, monkeypatch):
    feed = LiveFeed(spark, tmp_path / "feed")
    panel = live_panel.LivePanel(spark, tmp_path / "panel")
    event_df = table(spark, "live_events", [{"severity": 1}])
    run = Run(tmp_path / "checkpoint")
    with monkeypatch.context() as patch:
        patch.setattr(segments, "day_name", lambda days_ago=0: "19991231")
        feed.append(event_df, "logs", "old")
        live_panel.monitor_feed(feed, panel, run)
    assert not feed.append(event_df, "logs", "old")
    feed.append(event_df)
    live_panel.monitor_feed(feed, panel, run)
    feed.close_days()

    # A reader that still listed the closed day's directory would count this copy.
    closed_day_dir = tmp_path / "feed" / "segments" / "19991231" / "logs"
    shutil.copytree(closed_day_dir / "old", closed_day_dir / "copy")
    feed.append(event_df)
    live_panel.monitor_feed(feed, panel, run)
    assert panel.figures.read().first().total_events == feed.read().count() == 3


def test_event_profile_counts_replayed_events_once(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "security_events")
    path = tmp_path / "profile"
    backfill_with_replays(
        events,
        lambda stream_df, run: profiles.start_event_profile_query(stream_df, path, run),
        tmp_path,
    )
    assert_same_rows(
        profiles.profile_table(spark, path).read(),
        event_profile(clean_security_events(events)),
    )


def test_summary_counts_replayed_events_once(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "live_events")
    summary = Snapshot(spark, tmp_path / "summary")
    backfill_with_replays(
        events,
        lambda stream_df, run: live_panel.start_summary_query(stream_df, summary, run),
        tmp_path,
    )
    assert_same_rows(summary.read(), live.live_summary(events))


def test_hourly_metrics_count_replayed_events_once(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "live_events")
    path = tmp_path / "hourly"
    backfill_with_replays(
        events,
        lambda stream_df, run: live_panel.start_hourly_metrics_query(
            stream_df, path, run
        ),
        tmp_path,
    )
    assert_same_rows(
        live_panel.hourly_table(spark, path).read().drop("day"),
        live.hourly_metrics(events),
    )


def test_recent_events_without_ids_are_not_duplicated_on_replay(
    spark, odd_dir, tmp_path
):
    events = read_table(spark, odd_dir, "live_events").drop("live_id")
    snapshot = Snapshot(spark, tmp_path / "recent")
    backfill_with_replays(
        events,
        lambda stream_df, run: live_panel.start_recent_events_query(
            stream_df, snapshot, run, key=None
        ),
        tmp_path,
    )
    assert_same_rows(
        snapshot.read(), live.recent_events(events, ties=FEED_FIELDS.names[1:])
    )


def test_recent_events_are_deduplicated_on_redelivery(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "live_events")
    snapshot = Snapshot(spark, tmp_path / "recent")
    for attempt, input_df in enumerate([events.union(events), events]):
        backfill(
            input_df,
            lambda stream_df, run: live_panel.start_recent_events_query(
                stream_df, snapshot, run
            ),
            tmp_path / str(attempt),
        )
    assert_same_rows(snapshot.read(), live.recent_events(events))


def test_late_event_rewrites_only_its_daily_partition(spark, tmp_path):
    timestamps = ["2025-03-01 10:00:00", "2025-03-05 10:00:00", "2025-03-01 10:59:59"]
    events = table(spark, "live_events", [{"ts": utc(ts)} for ts in timestamps])
    path = tmp_path / "hourly"
    mtime_history = []

    def start_query(stream_df, run):
        mtime_history.append(get_data_file_mtimes(path))
        return live_panel.start_hourly_metrics_query(stream_df, path, run)

    backfill(events, start_query, tmp_path / "backfill", "live_id")
    assert [
        name.partition("/")[0]
        for name, _ in mtime_history[-1].items() & get_data_file_mtimes(path).items()
    ] == ["day=2025-03-05"]
    hourly_df = (
        live_panel.hourly_table(spark, path).read().select("hour_start", "events")
    )
    assert collect_sorted_tuples(hourly_df) == [
        (utc(timestamps[0]), 2),
        (utc(timestamps[1]), 1),
    ]


def test_stream_enrichment_matches_sql_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        streams.stream_enrich_live_events(spark, odd_dir),
        streams_sql.ENRICHED_LIVE_EVENTS,
        odd_dir,
    )


def test_running_monitor_processes_new_logs_and_external_appends(spark, tmp_path):
    (log_dir := tmp_path / "logs").mkdir()
    feed = LiveFeed(spark, tmp_path / "feed")
    panel = live_panel.LivePanel(spark, tmp_path / "panel")
    run = Run(tmp_path / "checkpoint", interval="100 milliseconds")
    queries = logs.monitor_logs(stream_log_lines(spark, log_dir), feed, panel, run)
    try:
        feed.append(
            table(
                spark,
                "live_events",
                [{"outcome": "Success", "ts": utc("2025-01-01 00:00:00")}],
            )
        )
        # A synthetic log line.
        (tmp_path / "new.json").write_text(
            '{"message":"ransom","time":"2025-01-02 03:04:05"}\n'
        )
        (tmp_path / "new.json").rename(log_dir / "new.json")
        time.sleep(0.5)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_tuples(
        panel.figures.read().select("total_events", "log_events", "success_pct")
    ) == [(2, 1, 50.0)]
    assert collect_sorted_tuples(panel.recent.read().select("rank", "clock_time")) == [
        (1, "03:04:05"),
        (2, "00:00:00"),
    ]
