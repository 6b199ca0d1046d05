"""Tests for cleaning, sampling, enrichment and the jobs that publish the enriched dataset."""

import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc, lit, nanvl, stddev

from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    records,
    run_sql,
    get_supplied_data_dir,
    table,
    collect_sorted_tuples,
)
from threatlens.operators import clean, enrich, sampling
from threatlens.plans.enrichment import ensure_enriched, publish_enriched
from threatlens.plans.inputs import HistoricalInputs
from threatlens.queries import enrichment, enrichment_sql, features
from threatlens.schemas import (
    EVENT_METRIC_FIELDS,
    SESSION_METRIC_FIELDS,
    TEXT,
    SchemaError,
    build_schema,
)
from threatlens.sources.enriched import read_enriched
from threatlens.sources.partitioned import DatasetError, DatasetState
from threatlens.sources.tables import create_small_dataframe


@pytest.fixture
def history(spark):
    incidents = [
        {"attack_type": "DDoS", "year": 2022},
        {"attack_type": "DDoS", "year": 2021},
        {"attack_type": "DDoS"},
        {"attack_type": "ddos", "year": 2022},
        {"attack_type": "", "year": 2022},
    ]
    events = [
        {
            "attack_type": "DDoS",
            "ts": "2022-06-01",
            "event_id": "a",
            "attack_severity": "Low",
            "source_ip": "x",
        },
        {
            "attack_type": "DDoS",
            "ts": "2021-12-31T23:00:00-05:00",
            "attack_severity": "Critical",
            "source_ip": "x",
        },
        {
            "attack_type": "DDoS",
            "ts": "2022-06-01",
            "event_id": "a",
            "attack_severity": "low",
            "source_ip": "x ",
        },
        {
            "attack_type": "DDoS",
            "ts": "never",
            "event_id": "b",
            "data_exfiltrated": True,
        },
        {"attack_type": "ddos", "ts": "2022-06-01", "event_id": "c"},
    ]
    sessions = [
        {
            "attack_type": "DDoS",
            "ts": "2020-01-01",
            "attacker_ip": "y",
            "data_compromised_gb": float("nan"),
        },
        {
            "attack_type": "DDoS",
            "ts": "2025-01-01",
            "data_compromised_gb": 3.0,
            "mitigation_method": "Drop",
        },
    ]
    return HistoricalInputs(
        table(spark, "incidents", incidents),
        table(spark, "security_events", events),
        table(spark, "attack_sessions", sessions),
    )


def test_enrichment_matches_expected_metrics(history, tmp_path):
    published = publish_enriched(history, tmp_path / "enriched")
    event_metrics = (2, 2.5, None, 2)
    null_event_metrics = (None,) * 4
    session_metrics = (1, 3.0, None, None, None, 1)
    null_session_metrics = (None,) * 6
    actual = published.rows.select(
        "incident_id",
        "attack_type",
        *EVENT_METRIC_FIELDS.names,
        *SESSION_METRIC_FIELDS.names,
    )
    assert collect_sorted_tuples(actual) == [
        (1, "DDoS", *event_metrics, *session_metrics),
        (2, "DDoS", *null_event_metrics, *session_metrics),
        (3, "DDoS", *null_event_metrics, *session_metrics),
        (4, "ddos", *null_event_metrics, *null_session_metrics),
        (5, None, *null_event_metrics, *null_session_metrics),
    ]
    assert (published.audit.event_pct, published.audit.session_pct) == (20.0, 60.0)


def test_republishing_removes_stale_partitions(history, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    publish_enriched(history, tmp_path)
    subset = HistoricalInputs(
        history.incidents.filter("incident_id = 1"), history.events, history.sessions
    )
    assert publish_enriched(subset, tmp_path).rows.count() == 1
    assert [path.rpartition("/")[0] for path in get_data_file_mtimes(tmp_path)] == [
        "attack_type=DDoS/year=2022"
    ]


def test_invalid_inputs_fail_fast(spark, history, tmp_path):
    with pytest.raises(
        SchemaError, match="country is missing; year is string, not int"
    ):
        HistoricalInputs(
            history.incidents.drop("country").withColumn("year", lit("2020")),
            history.events,
            history.sessions,
        )
    with pytest.raises(AnalysisException, match="incidents.parquet"):
        HistoricalInputs.read(spark, tmp_path)


def test_ensure_enriched_builds_only_missing_or_unfinished_dataset(
    spark, odd_dir, tmp_path
):
    path = tmp_path / "not" / "yet" / "there"
    assert ensure_enriched(spark, odd_dir, path) == DatasetState.ABSENT
    initial_mtimes = get_data_file_mtimes(path)
    assert (
        ensure_enriched(spark, tmp_path / "no inputs needed", path)
        == DatasetState.COMPLETE
    )
    assert get_data_file_mtimes(path) == initial_mtimes

    (path / "_SUCCESS").unlink()
    (path / next(iter(initial_mtimes))).unlink()
    with pytest.raises(DatasetError, match="unfinished"):
        read_enriched(spark, path)
    assert ensure_enriched(spark, odd_dir, path) == DatasetState.UNFINISHED
    assert_same_rows(
        read_enriched(spark, path), HistoricalInputs.read(spark, odd_dir).enriched()
    )


def test_clean_incidents_renames_and_casts_columns_without_dropping_rows(spark):
    raw = create_small_dataframe(
        spark,
        [("DDoS", "2020.0", "1.5"), (None, "n/a", "$2")],
        build_schema(Kind=TEXT, Year=TEXT, Loss=TEXT),
    )
    cleaned = clean.clean_incidents(
        raw, {"Kind": "attack_type", "Year": "year", "Loss": "financial_loss_m"}
    )
    assert cleaned.dtypes == [
        ("attack_type", "string"),
        ("year", "int"),
        ("financial_loss_m", "double"),
    ]
    assert collect_sorted_tuples(cleaned) == [(None, None, None), ("DDoS", 2020, 1.5)]


def test_sessions_are_sampled_before_invalid_timestamps_are_dropped(spark):
    sessions = table(
        spark,
        "attack_sessions",
        [{"attack_type": "DDoS", "ts": ts} for ts in ["2020-01-01", None] * 100],
    )
    assert 10 < clean.clean_attack_sessions(sessions, n=60).count() < 50


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    ids = spark.range(20_000)
    shuffled = ids.repartition(7).sortWithinPartitions(desc("id"))
    for sampler in (
        sampling.sample_fraction,
        sampling.sample_exact,
        sampling.mark_split,
    ):
        assert collect_sorted_tuples(sampler(ids, ["id"])) == collect_sorted_tuples(
            sampler(shuffled, ["id"])
        )
        assert collect_sorted_tuples(sampler(ids, ["id"])) != collect_sorted_tuples(
            sampler(ids, ["id"], seed=1)
        )


@pytest.mark.parametrize(
    ("rows", "n"), [(50_000, 1), (50_000, 6000), (10, 6000), (0, 5), (10, 0)]
)
def test_sample_exact_returns_expected_row_count(spark, rows, n):
    assert len(
        set(collect_sorted_tuples(sampling.sample_exact(spark.range(rows), ["id"], n)))
    ) == min(rows, n)


def test_sampling_does_not_bias_train_test_split(spark):
    train, test = sampling.split_train_test(
        sampling.sample_exact(spark.range(100_000), ["id"]), ["id"]
    )
    assert train.count() + test.count() == 6000
    assert abs(test.count() - 1200) < 3 * math.sqrt(6000)


def _count_by_attack_type(df):
    return Counter(dict(collect_sorted_tuples(df.groupBy("attack_type").count())))


def test_samples_and_split_preserve_attack_type_distribution(spark):
    data_dir = get_supplied_data_dir("sf0.1")
    sampled_event_counts = _count_by_attack_type(
        enrichment.sample_events_fraction(spark, data_dir)
    )
    for attack_type, eligible in _count_by_attack_type(
        enrichment.clean_security_events(spark, data_dir)
    ).items():
        assert abs(sampled_event_counts[attack_type] - eligible / 4) <= 3 * math.sqrt(
            eligible
        )

    session_counts = _count_by_attack_type(
        clean.filter_attack_types(HistoricalInputs.read(spark, data_dir).sessions)
    )
    sampled_session_counts = _count_by_attack_type(
        enrichment.sample_sessions_exact(spark, data_dir)
    )
    assert sampled_session_counts.total() == 6000
    for attack_type, eligible in session_counts.items():
        expected = eligible * 6000 / session_counts.total()
        assert (
            abs(sampled_session_counts[attack_type] - expected)
            <= 6 * math.sqrt(expected) + 3
        )

    split = features.split_train_test(spark, data_dir)
    test_counts = _count_by_attack_type(split.filter("split = 'test'"))
    for attack_type, eligible in _count_by_attack_type(split).items():
        assert abs(test_counts[attack_type] - eligible / 5) <= 3 * math.sqrt(eligible)


def test_sampled_enrichment_keeps_all_incidents_and_stays_within_error_bounds(spark):
    data_dir = get_supplied_data_dir("sf0.1")
    exact_by_id = {
        row["incident_id"]: row
        for row in run_sql(enrichment_sql.ENRICHED_INCIDENTS, data_dir).to_pylist()
    }
    approx_rows = records(enrichment.enrich_incidents_sampled(spark, data_dir))
    assert sorted(row["incident_id"] for row in approx_rows) == sorted(exact_by_id)
    sessions = clean.filter_attack_types(
        HistoricalInputs.read(spark, data_dir).sessions
    )
    sample_fractions = {
        "event_count": 0.25,
        "event_exfiltrations": 0.25,
        "session_count": 6000 / sessions.count(),
    }
    stddev_exprs = [
        stddev(nanvl(measure, lit(None))).alias(name)
        for name, measure in enrich.SESSION_AVG_COLUMNS.items()
    ]
    stddevs = {
        row["attack_type"]: row
        for row in records(sessions.groupBy("attack_type").agg(*stddev_exprs))
    }
    assert sample_fractions["session_count"] < 0.2
    for row in approx_rows:
        exact = exact_by_id[row["incident_id"]]
        for count_col, fraction in sample_fractions.items():
            expected = (exact[count_col] or 0) * fraction
            assert abs((row[count_col] or 0) - expected) <= 6 * math.sqrt(expected) + 3
        assert (row["event_unique_ips"] or 0) <= (exact["event_unique_ips"] or 0)
        if (row["event_count"] or 0) >= 100:
            std_error = 1.5 / math.sqrt(row["event_count"])
            assert row["event_avg_severity"] == pytest.approx(
                exact["event_avg_severity"], abs=6 * std_error
            )
        for avg_col in (
            enrich.SESSION_AVG_COLUMNS if (row["session_count"] or 0) >= 100 else ()
        ):
            std_error = (stddevs[row["attack_type"]][avg_col] or 0) / math.sqrt(
                row["session_count"]
            )
            assert row[avg_col] == pytest.approx(exact[avg_col], abs=6 * std_error)


def test_duplicate_and_near_duplicate_events_are_sampled_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 300)
    near_duplicates = [
        {"attack_type": "DDoS", "ts": "2022-06-01", "destination_ip": str(i)}
        for i in range(4000)
    ]
    events = table(
        spark,
        "security_events",
        near_duplicates + [{"attack_type": "Malware", "ts": "2022-06-01"}] * 4000,
    )
    sampled_counts = _count_by_attack_type(enrich.prepare_profile_events(events, 0.25))
    assert sampled_counts == pytest.approx(
        {"DDoS": 1000, "Malware": 1000}, abs=6 * math.sqrt(1000) + 3
    )
    assert sampled_counts == _count_by_attack_type(
        enrich.prepare_profile_events(events.repartition(5), 0.25)
    )
    assert enrich.prepare_profile_events(events, 1.0).count() == 8000


def test_approx_unique_sources_is_close_to_exact(spark, odd_dir, empty_dir):
    for data_dir in (get_supplied_data_dir("sf0.1"), odd_dir, empty_dir):
        rows = [
            tuple(row.values())
            for row in run_sql(
                enrichment_sql.EXACT_UNIQUE_SOURCES, data_dir
            ).to_pylist()
        ]
        exact = {row[:4]: row[4] for row in rows}
        estimated = {
            row[:4]: row[4]
            for row in collect_sorted_tuples(
                enrichment.approx_unique_sources(spark, data_dir)
            )
        }
        assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_unique_sources_is_zero_when_all_ips_are_null(history):
    events = clean.clean_security_events(history.events).withColumn(
        "source_ip", lit(None).cast(TEXT)
    )
    assert {
        row["unique_ips"] for row in records(enrich.approx_unique_sources(events))
    } == {0}
