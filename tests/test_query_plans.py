"""Tests for the physical plan properties that queries need to run at scale."""

import re

import pytest

from tests.support import physical_plan, get_supplied_data_dir
from threatlens.operators.logs import normalize_logs
from threatlens.operators.uploads import validate_dataset_lines, cast_accepted_lines
from threatlens.plans.inputs import HistoricalInputs
from threatlens.queries import dashboard, enrichment, features, feed, logs, verdicts
from threatlens.sources.tables import read_table


@pytest.fixture
def data(setting):
    """Return the supplied data directory, with automatic broadcast joins disabled to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", 2000)
    return get_supplied_data_dir("sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        enrichment.attack_overview,
        enrichment.join_coverage,
        enrichment.stage_counts,
        enrichment.sample_sessions_exact,
        dashboard.kpis,
        dashboard.incidents_by_year_attack,
        dashboard.severity_by_attack,
        logs.classify_logs_site_rules,
        logs.log_key_inventory,
        logs.log_source_profile,
        feed.live_vs_history,
        features.scale_features,
        verdicts.confusion_matrix,
        verdicts.roc_auc,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, data, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", physical_plan(query(spark, data))
    )


def test_enrichment_broadcasts_profiles_pushes_filters_and_prunes_columns(spark, data):
    plan = physical_plan(HistoricalInputs.read(spark, data).enriched())
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(attack_type", plan)) == 2
    assert "threat_intel" not in plan and "user_role" not in plan


def test_incident_filter_prunes_partitions(spark, data):
    plan = physical_plan(dashboard.filter_incidents(spark, data))
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ >= 2018[^\]]*attack_type#\d+ IN", plan
    )
    assert "In(target_industry" in plan


def test_recent_events_avoids_global_sort(spark, data):
    plan = physical_plan(feed.recent_events(spark, data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_approx_unique_sources_scans_input_once(spark, data):
    assert (
        physical_plan(enrichment.approx_unique_sources(spark, data)).count("FileScan")
        == 1
    )


def test_normalize_logs_parses_once_without_shuffle(spark, data):
    plan = physical_plan(normalize_logs(read_table(spark, data, "raw_logs")))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_codegen_methods_stay_below_jit_size_limit(spark, data, capsys):
    validated_df = validate_dataset_lines(
        read_table(spark, data, "upload_lines"),
        read_table(spark, data, "header_aliases"),
        "incidents",
    )
    parsing_queries = [
        logs.normalize_text_logs,
        logs.log_source_profile,
        logs.classify_logs_site_rules,
        feed.read_live_feed,
    ]
    for df in [
        cast_accepted_lines(validated_df, "incidents"),
        normalize_logs(read_table(spark, data, "raw_logs")),
    ]:
        df.explain("codegen")
    for query in parsing_queries:
        query(spark, data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
