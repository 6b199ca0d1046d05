"""Follow mode: stream raw logs into the live feed, and the feed into the live panel."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions.json_values import allow_duplicate_keys
from threatlens.operators import logs
from threatlens.operators.log_quality import count_line_statuses
from threatlens.operators.logs import STANDARD_RULES, LogRules
from threatlens.operators.text_logs import PLAIN_TEXT, is_text, normalize_text_lines
from threatlens.plans.logs import LOG_WRITER
from threatlens.sources.feed import LiveFeed
from threatlens.sources.locations import PathLike, join_path
from threatlens.sources.segments import SegmentedTable
from threatlens.sources.snapshots import Snapshot
from threatlens.sources.workspace import cached
from threatlens.streaming.live_panel import LivePanel, monitor_feed
from threatlens.streaming.runtime import Run

# In memory, a parsed line takes roughly its length plus PARSED_BYTES_PER_LINE, many times its size on disk.
PARSED_BYTES_PER_TASK = 2**25
PARSED_BYTES_PER_LINE = 256


class LogIngestionAudit:
    """Tracks cumulative line status ``counts`` per source and a ``quarantine`` table of rejected lines."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.counts = Snapshot(spark, join_path(path, "line_counts"))
        self.quarantine = SegmentedTable(spark, join_path(path, "quarantine"))

    def enter(self, judged: DataFrame, batch_id: str) -> None:
        """Idempotently record a batch's ``status`` counts and quarantine its rejected lines."""
        if self.counts.includes(batch_id):
            return
        self.quarantine.append(
            judged.filter(logs.is_rejected()).withColumnRenamed("status", "reason"),
            batch_id,
        )
        counts = count_line_statuses(judged)
        previous = self.counts.read()
        if previous is not None:
            counts = (
                counts.union(previous).groupBy("source").sum().toDF(*counts.columns)
            )
        self.counts.publish(counts, batch_id)


def _repartition_by_size(lines: DataFrame) -> DataFrame:
    """Repartition a large batch so that each task holds at most about :data:`PARSED_BYTES_PER_TASK`."""
    ((estimated_bytes,),) = lines.agg(
        F.sum(zeroifnull(octet_length("line")) + PARSED_BYTES_PER_LINE)
    ).collect()
    num_partitions = ceil((estimated_bytes or 0) / PARSED_BYTES_PER_TASK)
    return (
        lines.repartition(
            max(num_partitions, lines.sparkSession.sparkContext.defaultParallelism)
        )
        if num_partitions > 1
        else lines
    )


def follow_logs(
    lines: DataFrame,
    feed: LiveFeed,
    run: Run,
    rules: LogRules = STANDARD_RULES,
    with_text: bool = False,
    accounts: LogIngestionAudit | None = None,
    trace: SegmentedTable | None = None,
) -> StreamingQuery:
    """Normalize incoming lines and append them to the feed. All writes are idempotent per batch ID.

    ``with_text`` also converts system log and firewall lines to events. The feed has no IDs; ``trace``
    stores each event with its source line ID for lineage.
    """

    def parse(raw_lines: DataFrame) -> DataFrame:
        parsed = logs.parse_log_lines(raw_lines, rules.keys)
        if with_text:
            parsed = parsed.withColumn(
                "status", when(is_text(), PLAIN_TEXT).otherwise(col("status"))
            )
        return parsed

    def append(parsed: DataFrame, batch_id: str) -> None:
        events = logs.normalize_parsed(parsed, rules)
        if with_text:
            text_lines = parsed.filter(col("status") == PLAIN_TEXT).select(
                *lines.columns
            )
            events = events.union(normalize_text_lines(text_lines, rules))
        feed.append(
            events if trace is None else trace.append(events, batch_id),
            LOG_WRITER,
            batch_id,
        )

    def append_and_audit(batch_df: DataFrame, batch_id: str) -> None:
        with cached(parse(_repartition_by_size(batch_df))) as parsed:
            append(parsed, batch_id)
            accounts.enter(parsed.select(*lines.columns, "status"), batch_id)

    if accounts is None:
        return run.each_batch(parse(lines), append)
    # A streaming query clones the session and its config at startup, so set this before starting it.
    allow_duplicate_keys(lines.sparkSession)
    return run.each_batch(lines, append_and_audit)


def monitor_logs(
    lines: DataFrame, feed: LiveFeed, panel: LivePanel, run: Run, **kwargs
) -> list[StreamingQuery]:
    """Start :func:`follow_logs` with ``kwargs``, then :func:`~.live_panel.monitor_feed`.

    The panel reads the feed, not the logs, so it also includes existing rows and those from other writers.
    Without a trigger interval, log ingestion finishes first so that the panel includes its output.
    """
    ingest_query = follow_logs(lines, feed, run.part("feed"), **kwargs)
    if run.interval is None:
        ingest_query.awaitTermination()
    return [ingest_query, monitor_feed(feed, panel, run.part("panel"))]
