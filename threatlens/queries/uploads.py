"""Validate and load user-uploaded CSV files, and merge them into the published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators.uploads import infer_schemas
from threatlens.plans import merges, uploads
from threatlens.plans.inputs import HistoricalInputs
from threatlens.session import side_by_side
from threatlens.sources.enriched import (
    read_enriched,
    read_enriched_with_origin,
    write_enriched,
)
from threatlens.sources.tables import read_line_table, read_table
from threatlens.sources.workspace import new_workspace_path


def _read_lines_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_line_table(spark, data_dir, "upload_lines"), read_table(
        spark, data_dir, "header_aliases"
    )


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return uploads.load_files(*_read_lines_and_aliases(spark, data_dir), dataset).rows


def _publish_and_load(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[HistoricalInputs, str, DataFrame]:
    history = HistoricalInputs.read(spark, data_dir)
    path = new_workspace_path(spark, "enriched")
    jobs = [
        lambda: write_enriched(history.enriched(), path),
        lambda: _load_dataset(spark, data_dir, dataset),
    ]
    _, uploaded_df = side_by_side(spark, jobs)
    return history, path, uploaded_df


def load_incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incident files into the incident schema, resolving header aliases and column order."""
    return _load_dataset(spark, data_dir, "incidents")


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load security event files into the event schema, resolving header aliases and column order."""
    return _load_dataset(spark, data_dir, "events")


def load_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attack session files into the session schema, resolving header aliases and column order."""
    return _load_dataset(spark, data_dir, "sessions")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return infer_schemas(read_line_table(spark, data_dir, "upload_lines"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns and parseable line count, and quarantine malformed lines."""
    return uploads.validate_uploads(
        *_read_lines_and_aliases(spark, data_dir),
        new_workspace_path(spark, "upload-quarantine"),
    )


def enrich_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job on only the uploaded files and read back the published output."""
    return uploads.enrich_uploads(
        *_read_lines_and_aliases(spark, data_dir), new_workspace_path(spark, "enriched")
    ).rows


def merge_uploaded_incidents(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Upsert uploaded incidents into the published dataset and return it. Idempotent across ``attempts``."""
    history, path, uploaded_incidents = _publish_and_load(spark, data_dir, "incidents")
    for _ in range(attempts):
        merges.merge_incidents(
            uploaded_incidents, history.events, history.sessions, path
        )
    return read_enriched_with_origin(spark, path)


def merge_late_events(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Merge uploaded events into the published dataset and return it. Idempotent across ``attempts``."""
    history, path, late_events = _publish_and_load(spark, data_dir, "events")
    late_events_path = new_workspace_path(spark, "late-events")
    for _ in range(attempts):
        merges.merge_late_events(late_events, history.events, path, late_events_path)
    return read_enriched(spark, path)
