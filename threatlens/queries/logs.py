"""Queries that normalize raw sensor logs and report data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import log_quality, logs, text_logs
from threatlens.plans.logs import audit_logs, ingest_logs
from threatlens.sources.feed import LiveFeed
from threatlens.sources.tables import read_line_table, read_table
from threatlens.sources.workspace import new_workspace_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "raw_logs")


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize JSON log lines into feed events, append them to a new CSV feed, and return them."""
    feed = LiveFeed(spark, new_workspace_path(spark, "feed"))
    trace_path = new_workspace_path(spark, "log-events")
    ingest_logs(_lines(spark, data_dir), feed, trace=trace_path)
    return spark.read.parquet(trace_path)


def normalize_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize plain-text lines, such as system and firewall logs, into feed events."""
    return text_logs.normalize_text_logs(_lines(spark, data_dir))


def audit_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, blank, non-object and malformed lines per sensor, and quarantine the last two kinds."""
    return audit_logs(
        _lines(spark, data_dir), new_workspace_path(spark, "log-quarantine")
    )


def quarantined_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines :func:`audit_log_lines` quarantines, with rejection reasons for follow-up with sensor owners."""
    rejected = logs.parse_lines(_lines(spark, data_dir)).filter(logs.is_rejected())
    return rejected.select("source", "line_id", "line", "status").withColumnRenamed(
        "status", "reason"
    )


def log_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's attack type and the built-in keyword it matched."""
    return logs.explain_attack_types(_lines(spark, data_dir))


def classify_logs_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line's attack type using the site-specific keyword rules in priority order."""
    return logs.classify_by_rules(
        _lines(spark, data_dir), read_table(spark, data_dir, "keyword_rules")
    )


def map_logs_site_aliases(
    spark: SparkSession, data_dir: str, keys: logs.LogKeys = logs.EXTENDED_KEYS
) -> DataFrame:
    """Extract each line's IP addresses, protocol and severity using extended key aliases."""
    events = logs.normalize_logs(
        _lines(spark, data_dir), logs.LogRules(keys, keywords=())
    )
    return events.select(
        "line_id", "source", "src_ip", "dst_ip", "protocol", "severity"
    )


def log_fallback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field falls back to its default value, per sensor."""
    return log_quality.fallback_counts(_lines(spark, data_dir))


def log_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each key and JSON type per sensor."""
    return log_quality.key_inventory(_lines(spark, data_dir))


def log_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, severity, data sent and distinct source IPs by sensor and attack type."""
    return log_quality.source_profile(logs.normalize_logs(_lines(spark, data_dir)))
