"""Dashboard queries for metrics and the status of the underlying data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threatlens.operators.audit import dataset_stats, row_count
from threatlens.operators.live import live_summary, recent_events
from threatlens.operators.panels import all_panels, aggregate_incident_cells
from threatlens.operators.selection import (
    DETAIL_COLUMNS,
    Selection,
    get_filter_options,
    filter_incidents,
    incident_detail,
)
from threatlens.schemas import FEED_FIELDS
from threatlens.sources.enriched import (
    enriched_dataset,
    read_enriched,
    read_enriched_with_origin,
)
from threatlens.sources.feed import read_live_feed
from threatlens.sources.locations import PathLike
from threatlens.sources.partitioned import DatasetState
from threatlens.sources.tables import empty_table

# Break ties between events in the same second by the displayed columns, then by the remaining ones.
_RECENT_TIEBREAKERS = list(
    dict.fromkeys(["attack_type", "country", "severity", *FEED_FIELDS.names[1:]])
)
_FILTER_OPTION_PANELS = {
    "year": "year_choices",
    "attack_type": "type_choices",
    "target_industry": "industry_choices",
}


@dataclass(frozen=True)
class Dashboard:
    """All data shown on the dashboard. The selection filters only ``panels`` and ``detail``."""

    panels: DataFrame
    detail: DataFrame
    choices: DataFrame
    live: DataFrame
    recent: DataFrame

    def as_table(self) -> DataFrame:
        """Union all panels into one long-format table. Columns that a ``panel`` doesn't use are null."""

        def build_panel(
            name: str, df: DataFrame, label_column: str, *extra_columns: Column | str
        ) -> DataFrame:
            return df.select(
                lit(name).alias("panel"),
                col(label_column).alias("label"),
                *extra_columns,
            )

        live_metrics = self.live.drop("top_attack_type").unpivot(
            [], None, "figure", "value"
        )
        severity = col("severity").alias("value")
        parts = [
            self.panels.withColumn("rank", lit(None)).select(
                "panel", "label", "year", "rank", "value"
            ),
            build_panel(
                "detail", self.detail, "origin", "rank", "record_id", *DETAIL_COLUMNS
            ),
            self.choices.replace(_FILTER_OPTION_PANELS, subset="dimension").toDF(
                "panel", "label", "rank"
            ),
            build_panel("live", live_metrics, "figure", "value"),
            build_panel("live_top", self.live, "top_attack_type"),
            build_panel(
                "recent",
                self.recent,
                "clock_time",
                "rank",
                "attack_type",
                "country",
                severity,
            ),
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _build_panels(
    enriched: DataFrame, live_events: DataFrame, selection: Selection
) -> DataFrame:
    return all_panels(
        aggregate_incident_cells(
            filter_incidents(enriched, selection), by_country=True
        ),
        live_events,
    )


def refresh_panels(
    spark: SparkSession,
    path: PathLike,
    live_events: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Return all KPIs and panels for a selection as ``panel, label, year, value``.

    The selected partitions of the published dataset are scanned once for all panels.
    """
    return _build_panels(read_enriched(spark, path), live_events, selection)


def build_dashboard(
    spark: SparkSession,
    path: PathLike,
    feed_path: PathLike,
    selection: Selection = Selection(),
) -> Dashboard:
    """Build the dashboard using only the published dataset, including merged data, and the CSV feed."""
    enriched = read_enriched_with_origin(spark, path)
    live_events = read_live_feed(spark, feed_path)
    return Dashboard(
        _build_panels(enriched, live_events, selection),
        incident_detail(enriched, selection, key=("origin", "record_id")),
        get_filter_options(enriched),
        live_summary(live_events),
        recent_events(live_events, ties=_RECENT_TIEBREAKERS),
    )


def status(spark: SparkSession, path: PathLike, live_events: DataFrame) -> DataFrame:
    """Return the stored dataset's size and layout (zeros if it is missing) and the feed's row count."""
    dataset = enriched_dataset(spark, path)
    is_complete = dataset.state() == DatasetState.COMPLETE
    return dataset_stats(
        dataset.read() if is_complete else empty_table(spark, dataset.schema)
    ).select(
        lit(is_complete).alias("dataset_present"),
        "stored_rows",
        lit(len(dataset.stored_columns()) if is_complete else 0).alias(
            "stored_columns"
        ),
        "partitions",
        row_count(live_events).alias("live_events"),
    )
