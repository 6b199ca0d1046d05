"""Jobs that ingest raw sensor logs into the live feed and audit the parse status of every line."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from threatlens.operators import logs
from threatlens.operators.log_quality import status_counts
from threatlens.operators.shaping import get_observed_metrics
from threatlens.operators.text_logs import normalize_text_logs
from threatlens.plans.quarantine import quarantine_rejected_lines
from threatlens.sources.feed import LiveFeed
from threatlens.sources.locations import PathLike
from threatlens.sources.text_files import read_log_lines
from threatlens.sources.workspace import write_and_read_back

log = logging.getLogger(__name__)

LOG_WRITER = "logs"


def ingest_logs(
    lines: DataFrame,
    feed: LiveFeed,
    rules: logs.LogRules = logs.STANDARD_RULES,
    trace: PathLike | None = None,
    with_text: bool = False,
) -> dict[str, int]:
    """Normalize log lines, atomically append their events to the feed, and return line counts by status.

    The feed has no ids. For lineage, set ``trace`` to write each event and its line id to a new table there.
    ``with_text`` also extracts events from plain-text lines, which are still counted as malformed JSON.
    """
    observation = Observation()
    parsed = logs.parse_log_lines(lines, rules.keys).observe(
        observation, *status_counts()
    )
    events = logs.normalize_parsed(parsed, rules)
    if with_text:
        events = events.union(normalize_text_logs(lines, rules))
    feed.append(
        events if trace is None else write_and_read_back(events, trace), LOG_WRITER
    )
    counts = get_observed_metrics(observation)
    log.info("appended to %s: %s", feed.root.path, counts)
    return counts


def ingest_log_files(
    spark: SparkSession,
    input_path: PathLike,
    feed_path: PathLike,
    source: str | None = None,
    rules: logs.LogRules = logs.STANDARD_RULES,
    with_text: bool = False,
) -> dict[str, int]:
    """Run :func:`ingest_logs` on log files, tagging each line with ``source`` ('custom' by default)."""
    lines = read_log_lines(spark, input_path, source)
    feed = LiveFeed(spark, feed_path)
    return ingest_logs(lines, feed, rules, with_text=with_text)


def audit_logs(lines: DataFrame, quarantine_path: PathLike) -> DataFrame:
    """Count lines by sensor and status. Write malformed and non-object lines to a new table at ``quarantine_path``."""
    detail_columns = [*logs.get_line_id_columns(lines), "line"]
    line_counts = quarantine_rejected_lines(
        logs.parse_lines(lines),
        logs.is_rejected(),
        ["source"],
        detail_columns,
        quarantine_path,
    )
    return line_counts.groupBy("source").agg(*status_counts(col("count")))
