"""Live feed metrics. The counts and sums are plain aggregates, so batch and streaming jobs share them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from threatlens.functions.times import format_utc_time, utc_hour
from threatlens.functions.values import nan_as_null, percent
from threatlens.operators.reports import loss_or_null
from threatlens.operators.shaping import rank_groups
from threatlens.schemas import FEED_FIELDS, SUCCESS

RECENT_EVENTS_LIMIT = 15


def _count_successes() -> Column:
    return count_if(col("outcome") == SUCCESS)


def aggregate_by_attack_type(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute additive metrics per attack type, plus any ``extra_aggs``."""
    return events.groupBy("attack_type").agg(
        count("*").alias("events"),
        F.sum("severity").alias("severity_sum"),
        count("severity").alias("severities"),
        _count_successes().alias("successes"),
        *extra_aggs,
    )


def summarize_type_aggregates(
    type_aggregates: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`aggregate_by_attack_type` output into the live panel's summary row, plus any ``extra_aggs``."""
    frequency_order = when(
        col("attack_type").isNotNull(), struct(-col("events"), "attack_type")
    )
    return type_aggregates.agg(
        zeroifnull(F.sum("events")).alias("total_events"),
        min_by("attack_type", frequency_order).alias("top_attack_type"),
        try_divide(F.sum("severity_sum"), F.sum("severities")).alias("avg_severity"),
        percent(F.sum("successes"), F.sum("events")).alias("success_pct"),
        *extra_aggs,
    )


def live_summary(events: DataFrame) -> DataFrame:
    """Return the event count, most frequent attack type, mean severity, and success rate over *all* events."""
    return summarize_type_aggregates(aggregate_by_attack_type(events))


def _latest_first_order(ties: Sequence[str]) -> list[Column]:
    return [desc_nulls_last("ts"), *map(asc_nulls_last, ties)]


def get_latest_rows(
    events: DataFrame, k: int = RECENT_EVENTS_LIMIT, ties: Sequence[str] = ("live_id",)
) -> DataFrame:
    """Return the ``k`` latest rows by event time. Each task keeps only its top ``k``, avoiding a full sort."""
    return events.orderBy(*_latest_first_order(ties)).limit(k)


def recent_events(
    events: DataFrame, k: int = RECENT_EVENTS_LIMIT, ties: Sequence[str] = ("live_id",)
) -> DataFrame:
    """Return the ``k`` latest events with their rank and UTC time of day."""
    ranked = rank_groups(get_latest_rows(events, k, ties), _latest_first_order(ties))
    id_cols = [name for name in events.columns if name not in FEED_FIELDS.names]
    return ranked.select(
        *id_cols,
        "rank",
        format_utc_time(col("ts")).alias("clock_time"),
        *FEED_FIELDS.names,
    )


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Compute event count, mean severity and success rate per UTC hour and type, excluding null timestamps."""
    timestamped = events.filter(col("ts").isNotNull())
    return timestamped.groupBy(
        utc_hour(col("ts")).alias("hour_start"), "attack_type"
    ).agg(
        count("*").alias("events"),
        avg("severity").alias("avg_severity"),
        percent(_count_successes(), count("*")).alias("success_pct"),
    )


def daily_metrics(history: DataFrame) -> DataFrame:
    """Compute event count, mean severity, data volume and successes per ``event_day`` of the archived feed."""
    return history.groupBy("event_day").agg(
        count("*").alias("events"),
        avg("severity").alias("avg_severity"),
        zeroifnull(F.sum(nan_as_null(col("data_gb")))).alias("total_data_gb"),
        _count_successes().alias("successes"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all feed columns, keeping the lowest ``live_id`` and counting ``copies``.

    Using an aggregation rather than a window combines duplicates map-side, before the shuffle.
    """
    deduped = events.groupBy(*FEED_FIELDS.names).agg(
        F.min("live_id").alias("live_id"), count("*").alias("copies")
    )
    return deduped.select("live_id", *FEED_FIELDS.names, "copies")


def live_vs_history(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compare the attack type distributions of the feed and past incidents. A ``lift`` above 1 marks a rising type."""
    is_live = col("is_live")
    combined = events.select("attack_type", lit(True).alias("is_live")).union(
        incidents.select("attack_type", lit(False))
    )
    counts = (
        combined.filter(col("attack_type").isNotNull())
        .groupBy("attack_type")
        .agg(
            count_if(is_live).alias("live_events"),
            count_if(~is_live).alias("incidents"),
        )
    )

    def pct_of_total(count_col: str) -> Column:
        return percent(col(count_col), F.sum(count_col).over(Window.partitionBy()))

    shares = counts.withColumns(
        {
            "live_pct": pct_of_total("live_events"),
            "incident_pct": pct_of_total("incidents"),
        }
    )
    return shares.withColumn("lift", try_divide("live_pct", "incident_pct"))


def attack_context(incidents: DataFrame, session_metrics: DataFrame) -> DataFrame:
    """Return historical context per attack type: incident count, mean loss and session averages."""
    incident_stats = (
        incidents.filter(col("attack_type").isNotNull())
        .groupBy("attack_type")
        .agg(
            count("*").alias("past_incidents"), avg(loss_or_null()).alias("avg_loss_m")
        )
    )
    session_stats = session_metrics.select(
        "attack_type", "session_avg_data_gb", "session_avg_response_min"
    )
    return incident_stats.join(session_stats, "attack_type", "full")
