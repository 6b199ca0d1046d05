"""The main batch job: enrich the incidents, publish them, and audit the output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from threatlens.operators.audit import join_coverage, row_count
from threatlens.operators.clean import clean_attack_sessions
from threatlens.operators.enrich import prepare_profile_events
from threatlens.plans.inputs import HistoricalInputs
from threatlens.sources.enriched import (
    HISTORY_ID,
    enriched_dataset,
    materialize_if_missing,
)
from threatlens.sources.locations import PathLike
from threatlens.sources.partitioned import DatasetError, DatasetState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published dataset, read back from storage, and its audit metrics."""

    rows: DataFrame
    audit: Row


def publish_enriched(
    inputs: HistoricalInputs,
    path: PathLike,
    fraction: float | None = None,
    n: int | None = None,
    key: str = HISTORY_ID,
) -> PublishResult:
    """Replace the dataset at ``path`` with the enriched incidents, using write-audit-publish.

    With ``fraction`` or ``n``, metrics are computed from samples and the audit includes the sample sizes.
    """

    def audit(staged: DataFrame) -> Row:
        metrics = join_coverage(inputs.incidents, staged)
        if fraction is not None:
            metrics = metrics.withColumn(
                "sampled_events",
                row_count(prepare_profile_events(inputs.events, fraction)),
            )
        if n is not None:
            metrics = metrics.withColumn(
                "sampled_sessions", row_count(clean_attack_sessions(inputs.sessions, n))
            )
        (result,) = metrics.collect()
        if result.enriched_rows != result.incident_rows:
            raise DatasetError(
                f"{result.enriched_rows} rows were written for {result.incident_rows} incidents"
            )
        return result

    dataset = enriched_dataset(inputs.incidents.sparkSession, path, [key])
    audit_metrics = dataset.replace(inputs.enriched(fraction, n), audit)
    log.info("published %s: %s", path, audit_metrics.asDict())
    return PublishResult(dataset.read(), audit_metrics)


def ensure_enriched(
    spark: SparkSession, data_dir: PathLike, path: PathLike
) -> DatasetState:
    """Build the dataset at startup unless a complete one exists, and return its initial state.

    The inputs are read only if a build is needed.
    """
    initial_state = materialize_if_missing(
        spark, path, lambda: HistoricalInputs.read(spark, data_dir).enriched()
    )
    log.info("the dataset at %s was %s", path, initial_state)
    return initial_state
