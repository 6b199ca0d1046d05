"""Data quality metrics for each log source: what it sends and how well it normalizes.

All metrics use partial aggregation before the shuffle, so a high-volume source does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    min_by,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    when,
    zeroifnull,
)

from threatlens.functions.json_values import json_type, members
from threatlens.functions.values import empty_as_null
from threatlens.operators.logs import (
    ACCEPTED,
    BLANK,
    LINE_STATUSES,
    STANDARD_KEYS,
    LogKeys,
    is_rejected,
    parse_json_records,
    parse_log_lines,
    extract_fields,
)
from threatlens.operators.text_logs import PLAIN_TEXT


def status_counts(lines_per_row: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for the total line count and the count per status."""
    conditions = {"total": lit(True)} | {
        status: col("status") == status for status in LINE_STATUSES
    }
    return [
        zeroifnull(F.sum(when(cond, lines_per_row))).alias(f"{name}_lines")
        for name, cond in conditions.items()
    ]


def count_line_statuses(classified_lines: DataFrame) -> DataFrame:
    """Count total, JSON, plain-text, blank and quarantined lines per source. Empty sources are null, as in the feed."""
    status = col("status")
    return classified_lines.groupBy(empty_as_null(col("source")).alias("source")).agg(
        count("*").alias("total_lines"),
        count_if(status == ACCEPTED).alias("json_events"),
        count_if(status == PLAIN_TEXT).alias("text_events"),
        count_if(status == BLANK).alias("blank_lines"),
        count_if(is_rejected()).alias("quarantined_lines"),
    )


def fallback_counts(lines: DataFrame, keys: LogKeys = STANDARD_KEYS) -> DataFrame:
    """Count how often each field falls back to its default, per source. High counts suggest missing key mappings."""

    def count_nulls(field: str, alias: str) -> Column:
        return count_if(col(field).isNull()).alias(alias)

    return (
        extract_fields(parse_log_lines(lines, keys))
        .groupBy("source")
        .agg(
            count("*").alias("events"),
            count_if("lacks_time").alias("missing_time"),
            count_nulls("ts", "unreadable_time"),
            count_nulls("keyword", "no_keyword"),
            count_nulls("level", "default_severity"),
            count_nulls("byte_count", "no_bytes"),
            count_nulls("src_ip", "no_src_ip"),
            count_nulls("dst_ip", "no_dst_ip"),
        )
    )


def key_inventory(lines: DataFrame) -> DataFrame:
    """List each source's JSON keys with their type and frequency, for the two nesting levels the normalizer reads.

    Lines with the same schema share keys and types, so only one example per schema is flattened.
    """
    schema_examples = (
        parse_json_records(lines)
        .groupBy("source", schema_of_variant("record"))
        .agg(count("*").alias("lines"), any_value("line").alias("example"))
    )
    top_level = schema_examples.select(
        "source",
        "lines",
        lit(None).alias("parent_key"),
        explode(members(try_parse_json("example"))),
    )
    parent = array(struct("parent_key", "key", "value"))
    children = transform(
        map_entries(members(col("value"))),
        lambda entry: struct(
            col("key").alias("parent_key"),
            entry.key.alias("key"),
            entry.value.alias("value"),
        ),
    )
    keys = top_level.select(
        "source", "lines", inline(concat(parent, coalesce(children, array())))
    )
    return keys.groupBy(
        "source",
        "parent_key",
        col("key").alias("key_name"),
        json_type(col("value")).alias("json_type"),
    ).agg(F.sum("lines").alias("line_count"))


def source_profile(events: DataFrame) -> DataFrame:
    """Summarize event count, severity, data volume, distinct source IPs and time range per source and attack type."""
    return events.groupBy("source", "attack_type").agg(
        count("*").alias("events"), *_event_metric_aggs()
    )


def source_report(line_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Join the output of :func:`count_line_statuses` with each source's most frequent attack type and event metrics."""
    # Wrap the join key in a struct to make it null-safe, so lines without a source still match.
    join_key = struct("source").alias("sensor")
    type_counts = events.groupBy(join_key, "attack_type").count()
    top_type = min_by("attack_type", struct(-col("count"), "attack_type")).alias(
        "top_attack_type"
    )
    metrics = (
        type_counts.groupBy("sensor")
        .agg(top_type)
        .join(events.groupBy(join_key).agg(*_event_metric_aggs()), "sensor")
    )
    return (
        line_counts.select(join_key, "*")
        .join(metrics, "sensor", "left")
        .drop("sensor")
        .fillna(0, "unique_src_ips")
    )


def _event_metric_aggs() -> list[Column]:
    return [
        avg("severity").alias("avg_severity"),
        F.sum("data_gb").alias("total_data_gb"),
        count_distinct("src_ip").alias("unique_src_ips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
