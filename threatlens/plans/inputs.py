"""The three historical input tables of the enrichment job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threatlens.operators.enrich import enrich_incidents
from threatlens.schemas import (
    EVENT_FIELDS,
    INCIDENT_FIELDS,
    SESSION_FIELDS,
    require_columns,
)
from threatlens.session import side_by_side
from threatlens.sources.locations import PathLike
from threatlens.sources.tables import read_table


@dataclass(frozen=True)
class HistoricalInputs:
    """Incidents, security events and attack sessions, validated for required columns and types."""

    incidents: DataFrame
    events: DataFrame
    sessions: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.incidents, INCIDENT_FIELDS, "incidents")
        require_columns(self.events, EVENT_FIELDS, "security events")
        require_columns(self.sessions, SESSION_FIELDS, "attack sessions")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: PathLike) -> HistoricalInputs:
        """Read the three tables from ``data_dir``, failing fast if any is missing."""
        table_names = ("incidents", "security_events", "attack_sessions")
        return cls(
            *side_by_side(
                spark,
                [partial(read_table, spark, data_dir, name) for name in table_names],
            )
        )

    def enriched(
        self, fraction: float | None = None, n: int | None = None
    ) -> DataFrame:
        """Lazily apply :func:`~threatlens.operators.enrich.enrich_incidents` to these inputs."""
        return enrich_incidents(self.incidents, self.events, self.sessions, fraction, n)
