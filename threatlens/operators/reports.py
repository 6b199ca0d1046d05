"""Summary reports over all incidents, unfiltered. A null attack type or year forms its own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc_nulls_last

from threatlens.functions.values import nan_as_null
from threatlens.operators.shaping import rank_groups

PREVIEW_COLUMNS = (
    "country",
    "year",
    "attack_type",
    "financial_loss_m",
    "event_count",
    "event_avg_severity",
    "session_avg_data_gb",
)


def loss_or_null() -> Column:
    """Return the incident's loss in USD millions, treating NaN as null."""
    return nan_as_null(col("financial_loss_m"))


def _impact_aggs() -> list[Column]:
    return [
        avg(loss_or_null()).alias("avg_loss_m"),
        F.sum("affected_users").alias("total_affected_users"),
    ]


def _context_aggs() -> list[Column]:
    return [
        avg("event_avg_severity").alias("avg_event_severity"),
        avg("session_avg_data_gb").alias("avg_data_gb"),
    ]


def _rank_by_loss(attack_metrics: DataFrame) -> DataFrame:
    return rank_groups(
        attack_metrics, [desc_nulls_last("avg_loss_m"), asc_nulls_last("attack_type")]
    )


def impact_by_attack(incidents: DataFrame) -> DataFrame:
    """Rank attack types by mean loss and include their total affected users."""
    return _rank_by_loss(incidents.groupBy("attack_type").agg(*_impact_aggs()))


def yearly_totals(incidents: DataFrame) -> DataFrame:
    """Return the total loss and incident count per year, earliest first."""
    totals = incidents.groupBy("year").agg(
        F.sum(loss_or_null()).alias("total_loss_m"), count("*").alias("incidents")
    )
    return totals.orderBy("year")


def severity_vs_data(enriched: DataFrame) -> DataFrame:
    """Return mean event severity and session data loss per attack type, weighting years by incident count."""
    return enriched.groupBy("attack_type").agg(*_context_aggs())


def attack_overview(enriched: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`impact_by_attack` and :func:`severity_vs_data` in a single pass."""
    return _rank_by_loss(
        enriched.groupBy("attack_type").agg(
            count("*").alias("incidents"), *_impact_aggs(), *_context_aggs()
        )
    )


def preview_enriched(
    enriched: DataFrame, k: int = 5, key: str = "incident_id"
) -> DataFrame:
    """Return the preview columns of the first ``k`` enriched incidents, ordered by ``key``."""
    return enriched.select(key, *PREVIEW_COLUMNS).orderBy(key).limit(k)
