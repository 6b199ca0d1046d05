"""Entry point for the full batch pipeline: enrich, audit, publish, summarize and tune."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from threatlens.ml import tasks
from threatlens.ml.tuning import Grid
from threatlens.operators import reports
from threatlens.operators.audit import stage_counts
from threatlens.plans.enrichment import PublishResult, publish_enriched
from threatlens.plans.inputs import HistoricalInputs
from threatlens.plans.modelling import TunedForest, tune_forest
from threatlens.plans.reporting import deliver, new_report_folder
from threatlens.schemas import DOUBLE, INT, LONG, build_schema
from threatlens.session import side_by_side
from threatlens.sources.locations import PathLike, join_path
from threatlens.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

DATASET_FOLDER = "enriched"


def run_batch(
    spark: SparkSession,
    data_dir: PathLike,
    output: PathLike,
    fraction: float | None = None,
    n: int | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Publish ``output/enriched`` and a folder in ``output/reports``, and return the run's metrics as one row.

    Set ``fraction`` to sample the events and ``n`` to sample the sessions for a faster run.
    """
    inputs = HistoricalInputs.read(spark, data_dir)
    report_folder = new_report_folder(output)

    def publish() -> tuple[PublishResult, dict[str, DataFrame]]:
        published = publish_enriched(
            inputs, join_path(output, DATASET_FOLDER), fraction, n
        )
        summaries = {
            "stage_counts": stage_counts(
                inputs.incidents, inputs.events, inputs.sessions, published.rows
            ),
            "preview": reports.preview_enriched(published.rows),
            "impact_by_attack": reports.impact_by_attack(published.rows),
            "yearly_totals": reports.yearly_totals(published.rows),
            "severity_vs_data": reports.severity_vs_data(published.rows),
        }
        return published, deliver(report_folder, summaries)

    def tune() -> TunedForest:
        eligible = tasks.filter_sessions_with_measures(inputs.sessions, n)
        return tune_forest(
            eligible, tasks.ATTACK_TYPE_NUMERIC_TASK, report_folder, grid
        )

    (published, saved_reports), forest = side_by_side(spark, [publish, tune])
    row_counts = {
        (table, stage): count
        for table, stage, count in saved_reports["stage_counts"].collect()
    }
    log.info("rows left after each stage: %s", row_counts)
    log.info("preview:\n%s", saved_reports["preview"].toPandas().to_string(index=False))
    metrics = {
        "incident_rows": (LONG, row_counts["incidents", "loaded"]),
        "event_rows": (LONG, row_counts["security_events", "loaded"]),
        "session_rows": (LONG, row_counts["attack_sessions", "loaded"]),
        "stored_rows": (LONG, published.audit.enriched_rows),
        "event_matched": (LONG, published.audit.event_matched),
        "session_matched": (LONG, published.audit.session_matched),
        "model_rows": (LONG, forest.model_rows),
        "test_rows": (LONG, forest.test_rows),
        "best_trees": (INT, forest.tuning.chosen.trees),
        "best_depth": (INT, forest.tuning.chosen.depth),
        "accuracy": (DOUBLE, forest.accuracy),
        "weighted_f1": (DOUBLE, forest.weighted_f1),
    }
    schema = build_schema(
        **{name: data_type for name, (data_type, _) in metrics.items()}
    )
    report = create_small_dataframe(
        spark, [[value for _, value in metrics.values()]], schema
    )
    return deliver(report_folder, {"run": report})["run"]
