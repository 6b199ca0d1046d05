"""Audit metrics that show whether enrichment dropped, duplicated or failed to match rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from threatlens.functions.times import event_year
from threatlens.functions.values import percent
from threatlens.operators.enrich import EVENT_GROUP_KEYS
from threatlens.schemas import KNOWN_ATTACK_TYPES


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, to select alongside another table's metrics."""
    return df.agg(count("*")).scalar()


def join_coverage(incidents: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return one row with the incident counts before and after the joins, and each join's match count and rate."""
    n_rows = count("*")
    n_with_events = count("event_count")
    n_with_sessions = count("session_count")
    coverage = enriched.agg(
        n_rows.alias("enriched_rows"),
        n_with_events.alias("event_matched"),
        percent(n_with_events, n_rows).alias("event_pct"),
        n_with_sessions.alias("session_matched"),
        percent(n_with_sessions, n_rows).alias("session_pct"),
    )
    return coverage.select(row_count(incidents).alias("incident_rows"), "*")


def dataset_stats(enriched: DataFrame) -> DataFrame:
    """Return one row with the row, column, partition and match counts. Null keys also form partitions."""
    partition_counts = enriched.groupBy(*EVENT_GROUP_KEYS).agg(
        count("*").alias("stored_rows"),
        count("event_count").alias("event_matched"),
        count("session_count").alias("session_matched"),
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name)).alias(name)

    return partition_counts.agg(
        sum_or_zero("stored_rows"),
        lit(len(enriched.columns)).alias("stored_columns"),
        count("*").alias("partitions"),
        sum_or_zero("event_matched"),
        sum_or_zero("session_matched"),
    )


def stage_counts(
    incidents: DataFrame, events: DataFrame, sessions: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return each input's row count after every load, filter and aggregation stage."""
    incident_counts = enriched.agg(count("*").alias("enriched")).select(
        row_count(incidents).alias("loaded"), "*"
    )
    return (
        _unpivot_stage_counts("incidents", incident_counts)
        .unionByName(
            _unpivot_stage_counts(
                "security_events", _count_filter_stages(events, EVENT_GROUP_KEYS)
            )
        )
        .unionByName(
            _unpivot_stage_counts(
                "attack_sessions", _count_filter_stages(sessions, ["attack_type"])
            )
        )
    )


def _count_filter_stages(df: DataFrame, profile_keys: Sequence[str]) -> DataFrame:
    """Count all four stages in one scan by grouping rows that fail a filter under a null key."""
    is_known_type = col("attack_type").isin(*KNOWN_ATTACK_TYPES)
    groups = df.groupBy(
        when(is_known_type, col("attack_type")).alias("attack_type"),
        when(is_known_type, event_year(col("ts"))).alias("year"),
    ).count()
    group_size = col("count")
    has_valid_time = col("year").isNotNull()
    return groups.agg(
        zeroifnull(F.sum(group_size)).alias("loaded"),
        zeroifnull(F.sum(when(is_known_type, group_size))).alias("known_type"),
        zeroifnull(F.sum(when(has_valid_time, group_size))).alias("usable_time"),
        count_distinct(when(has_valid_time, struct(*profile_keys))).alias("profiled"),
    )


def _unpivot_stage_counts(table_name: str, counts: DataFrame) -> DataFrame:
    table_counts = counts.withColumn("input_table", lit(table_name))
    return table_counts.unpivot("input_table", counts.columns, "stage", "row_count")
