"""Queries that clean, profile and enrich the historical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatlens.functions.times import event_year
from threatlens.operators import audit, clean, enrich, reports, sampling
from threatlens.plans.batch_run import run_batch
from threatlens.plans.enrichment import publish_enriched
from threatlens.plans.inputs import HistoricalInputs
from threatlens.sources.tables import read_table
from threatlens.sources.workspace import new_workspace_path


def _clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_security_events(read_table(spark, data_dir, "security_events"))


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incidents with their attack type's event and session statistics, then publish and read them back."""
    return publish_enriched(
        HistoricalInputs.read(spark, data_dir), new_workspace_path(spark, "enriched")
    ).rows


def enrich_incidents_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a faster :func:`enrich_incidents` that computes statistics from 25% of events and 6,000 sessions."""
    history = HistoricalInputs.read(spark, data_dir)
    path = new_workspace_path(spark, "enriched")
    return publish_enriched(
        history, path, sampling.EVENT_SAMPLE_FRACTION, sampling.SESSION_SAMPLE_SIZE
    ).rows


def batch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job (enrich, audit, publish, summarize, tune the random forest) and return its metrics."""
    return run_batch(spark, data_dir, new_workspace_path(spark, "batch-run"))


def clean_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a known attack type and valid timestamp, adding event time, year and severity score."""
    events = _clean_events(spark, data_dir).drop("ts")
    leading_columns = ["event_id", "event_time", "year"]
    return events.select(
        *leading_columns,
        *[name for name in events.columns if name not in leading_columns],
    )


def clean_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with a known attack type and valid timestamp, adding a ``year`` column."""
    return clean.clean_attack_sessions(read_table(spark, data_dir, "attack_sessions"))


def sample_events_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 25% of valid events. Events have no unique key, so sampling uses all columns."""
    events = read_table(spark, data_dir, "security_events")
    return sampling.sample_fraction(
        clean.clean_security_events(events), events.columns
    ).select(*events.columns)


def sample_sessions_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 6,000 sessions with a known attack type; ``year`` is null for invalid timestamps."""
    sessions = clean.filter_attack_types(read_table(spark, data_dir, "attack_sessions"))
    return sampling.sample_exact(sessions, ["session_id"]).withColumn(
        "year", event_year(col("ts"))
    )


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, severity, exfiltrations and distinct source IPs by attack type and year."""
    return enrich.event_profile(_clean_events(spark, data_dir))


def session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, data loss, duration, severity, response time and distinct mitigations by attack type."""
    return enrich.session_profile(clean_attack_sessions(spark, data_dir))


def approx_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source IPs by type and year, by type and overall, for when exact counts are too expensive."""
    return enrich.approx_unique_sources(_clean_events(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident counts before and after enrichment, and the match rates of the event and session joins."""
    history = HistoricalInputs.read(spark, data_dir)
    return audit.join_coverage(history.incidents, history.enriched())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each load, filter and aggregation to show where the batch job drops them."""
    history = HistoricalInputs.read(spark, data_dir)
    return audit.stage_counts(
        history.incidents, history.events, history.sessions, history.enriched()
    )


def impact_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by mean loss and report their total affected users."""
    return reports.impact_by_attack(read_table(spark, data_dir, "incidents"))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total loss and incident count per year."""
    return reports.yearly_totals(read_table(spark, data_dir, "incidents"))


def severity_vs_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean event severity with mean data compromised per session for each attack type."""
    return reports.severity_vs_data(HistoricalInputs.read(spark, data_dir).enriched())


def attack_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize impact and severity per attack type, ranked by mean loss."""
    return reports.attack_overview(HistoricalInputs.read(spark, data_dir).enriched())


def preview_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five enriched incidents for spot-checking the joins before publishing."""
    return reports.preview_enriched(HistoricalInputs.read(spark, data_dir).enriched())
