"""Tests for dashboard filter selections, panels and the status check."""

import random

from pyspark.sql.functions import asc, desc

from tests.support import records, table, collect_sorted_tuples
from threatlens.operators import panels
from threatlens.operators.selection import (
    Selection,
    filter_incidents,
    match_saved_filters,
)
from threatlens.operators.shaping import rank_rows
from threatlens.plans import dashboard
from threatlens.plans.enrichment import ensure_enriched
from threatlens.schemas import DOUBLE, LONG, build_schema
from threatlens.sources.feed import read_live_feed
from threatlens.sources.tables import read_table, create_small_dataframe


def test_selection_and_saved_filter_match_same_incidents(spark, odd_dir):
    incidents = read_table(spark, odd_dir, "incidents")
    filters = read_table(spark, odd_dir, "saved_filters")
    expected = [
        (filter_id, incident_id)
        for filter_id, *criteria in filters.collect()
        for (incident_id,) in collect_sorted_tuples(
            filter_incidents(incidents, Selection(*criteria)).select("incident_id")
        )
    ]
    assert expected
    assert collect_sorted_tuples(
        match_saved_filters(incidents, filters).select("filter_id", "incident_id")
    ) == sorted(expected)


def test_dense_trend_fills_gaps_with_zero(spark):
    rows = [
        {"year": 2020, "attack_type": "a", "financial_loss_m": 2.0},
        {"year": 2022, "attack_type": "b"},
    ]
    incidents = table(
        spark, "incidents", [row | {"target_industry": "x"} for row in rows]
    )
    selected = match_saved_filters(
        panels.aggregate_incident_cells(incidents), Selection().as_saved_filter(spark)
    )
    assert collect_sorted_tuples(
        panels.loss_by_year_attack(selected, dense=True).drop("filter_id")
    ) == [
        (2020, "a", 2.0),
        (2020, "b", 0.0),
        (2022, "a", 0.0),
        (2022, "b", 0.0),
    ]


def test_empty_selection_and_missing_feed_return_zero_kpis(spark, odd_dir, tmp_path):
    ensure_enriched(spark, odd_dir, tmp_path / "enriched")
    empty_feed = read_live_feed(spark, tmp_path / "feed")
    panel_rows = records(
        dashboard.refresh_panels(
            spark, tmp_path / "enriched", empty_feed, Selection(attack_types=[])
        )
    )
    assert [(row["panel"], row["value"]) for row in panel_rows] == [("kpi", 0.0)] * 5


def test_status_reports_missing_data_instead_of_failing(spark, tmp_path):
    status = dashboard.status(
        spark, tmp_path / "enriched", read_live_feed(spark, tmp_path / "feed")
    )
    assert collect_sorted_tuples(status) == [(False, 0, 0, 0, 0)]


def test_ranks_are_consecutive_across_partitions_and_ties(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    rows = [
        (key, rng.choice([1.0, 1.0, rng.random()]))
        for key in rng.sample(range(10**6), 3000)
    ]
    ranked = rank_rows(
        create_small_dataframe(spark, rows, build_schema(key=LONG, loss=DOUBLE)),
        [desc("loss"), asc("key")],
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_tuples(ranked) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    )
