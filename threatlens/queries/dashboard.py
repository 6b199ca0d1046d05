"""Dashboard queries, computed from the published dataset for one selection or for all saved filters at once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators import panels, selection
from threatlens.operators.clean import clean_attack_sessions, clean_security_events
from threatlens.operators.enrich import (
    event_profile,
    join_event_profile,
    join_session_profile,
    session_profile,
)
from threatlens.operators.selection import Selection
from threatlens.plans import dashboard, merges
from threatlens.plans.enrichment import ensure_enriched
from threatlens.plans.inputs import HistoricalInputs
from threatlens.queries.uploads import load_event_files, load_incident_files
from threatlens.session import side_by_side
from threatlens.sources.enriched import read_enriched
from threatlens.sources.tables import read_optional_table, read_table
from threatlens.sources.workspace import new_workspace_path

CRITICAL_SERVICES = Selection(
    year_from=2018,
    year_to=2023,
    attack_types=("DDoS", "Phishing", "Ransomware"),
    industries=("Lending", "Hospitals", "Utilities"),
)


def _publish_dataset(spark: SparkSession, data_dir: str) -> str:
    """Build the enriched dataset in a new directory and return its path."""
    path = new_workspace_path(spark, "enriched")
    ensure_enriched(spark, data_dir, path)
    return path


def _load_filtered_cells(
    spark: SparkSession, data_dir: str, by_country: bool = False
) -> DataFrame:
    cells = panels.aggregate_incident_cells(
        read_table(spark, data_dir, "incidents"), by_country
    )
    return selection.match_saved_filters(
        cells, read_table(spark, data_dir, "saved_filters")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPIs and incident panels for the default selection from the published dataset."""
    live_events = read_optional_table(spark, data_dir, "live_events")
    return dashboard.refresh_panels(
        spark, _publish_dataset(spark, data_dir), live_events
    )


def serve_published_dashboard(
    spark: SparkSession, data_dir: str, chosen: Selection = Selection()
) -> DataFrame:
    """Merge uploaded incidents and late events, then build the panels, filter options, detail table and live panel."""
    history = HistoricalInputs.read(spark, data_dir)
    feed_path = new_workspace_path(spark, "feed")
    steps = [
        partial(step, spark, data_dir)
        for step in (_publish_dataset, load_incident_files, load_event_files)
    ]
    write_feed = partial(
        read_optional_table(spark, data_dir, "feed_lines").select("line").write.text,
        feed_path,
    )
    dataset_path, uploaded_incidents, late_events, _ = side_by_side(
        spark, [*steps, write_feed]
    )
    merges.merge_incidents(
        uploaded_incidents, history.events, history.sessions, dataset_path
    )
    merges.merge_late_events(
        late_events,
        history.events,
        dataset_path,
        new_workspace_path(spark, "late-events"),
    )
    return dashboard.build_dashboard(spark, dataset_path, feed_path, chosen).as_table()


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published dataset's row, column and partition counts, plus the live event count."""
    live_events = read_optional_table(spark, data_dir, "live_events")
    return dashboard.status(spark, _publish_dataset(spark, data_dir), live_events)


def filter_incidents(
    spark: SparkSession, data_dir: str, chosen: Selection = CRITICAL_SERVICES
) -> DataFrame:
    """Filter the published dataset by the given selection. Only the matching partitions are read."""
    return selection.filter_incidents(
        read_enriched(spark, _publish_dataset(spark, data_dir)), chosen
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, attack types and industries available as filter options."""
    return selection.get_filter_options(read_table(spark, data_dir, "incidents"))


def incident_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched incidents in the default selection, ranked by loss, with no row limit."""
    return selection.incident_detail(HistoricalInputs.read(spark, data_dir).enriched())


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident, loss, affected user, country and live event totals for each saved filter."""
    filters = read_table(spark, data_dir, "saved_filters")
    events = read_optional_table(spark, data_dir, "live_events")
    return panels.kpis(
        _load_filtered_cells(spark, data_dir, by_country=True), filters, events
    )


def attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of incidents by attack type for each saved filter."""
    return panels.attack_share(_load_filtered_cells(spark, data_dir))


def loss_by_year_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum loss by year and attack type for each saved filter."""
    return panels.loss_by_year_attack(_load_filtered_cells(spark, data_dir))


def incidents_by_year_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year and attack type for each saved filter, filling missing combinations with zero."""
    return panels.incidents_by_year_attack(
        _load_filtered_cells(spark, data_dir), dense=True
    )


def avg_loss_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by mean loss, ascending, for each saved filter."""
    return panels.avg_loss_by_attack(_load_filtered_cells(spark, data_dir))


def incidents_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by incident count for each saved filter."""
    return panels.incidents_by_industry(_load_filtered_cells(spark, data_dir))


def severity_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by the mean event severity of their incidents for each saved filter."""
    profile = event_profile(
        clean_security_events(read_table(spark, data_dir, "security_events"))
    )
    return panels.severity_by_attack(
        join_event_profile(_load_filtered_cells(spark, data_dir), profile)
    )


def data_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by mean data compromised per session for each saved filter."""
    profile = session_profile(
        clean_attack_sessions(read_table(spark, data_dir, "attack_sessions"))
    )
    return panels.data_by_attack(
        join_session_profile(_load_filtered_cells(spark, data_dir), profile)
    )


def top_countries_by_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by incident count for each saved filter."""
    return panels.top_countries_by_incidents(
        _load_filtered_cells(spark, data_dir, by_country=True)
    )


def top_countries_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by total loss for each saved filter."""
    return panels.top_countries_by_loss(
        _load_filtered_cells(spark, data_dir, by_country=True)
    )
