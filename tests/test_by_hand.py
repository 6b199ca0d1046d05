"""Check report queries against hand-computed results on synthetic rows with ties, nulls and NaN."""

import pytest

from tests.support import assert_same_rows, utc, write_tables
from threatlens.queries import dashboard, enrichment, feed, logs, uploads, verdicts

NAN = float("nan")
RECEIVED = utc("2025-03-02 00:00:00")
STATED = utc("2025-03-01 10:00:00")


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    "incidents": _rows(
        "country year attack_type target_industry financial_loss_m affected_users",
        ("B", 2020, "DDoS", "Bank", 1.0, 10),
        ("A", 2020, "DDoS", "bank", 3.0, None),
        ("B", 2021, "DDoS", "Bank", NAN, 5),
        ("B", 2020, "Malware", "Mine", 2.0, None),
        ("C", 999, "Other", "Mine", None, None),
        (None, None, None, "Zoo", 7.0, 1),
    ),
    "saved_filters": [
        {},
        {"year_from": 2021, "attack_types": ["DDoS", "DDoS", None]},
        {"industries": []},
    ],
    "security_events": _rows(
        "ts attack_type attack_severity",
        ("2020-05-01", "DDoS", "Low"),
        ("2020-12-31T23:30:00-05:00", "DDoS", "Critical"),
        ("2020-05-01", "Malware", "Medium"),
        ("2020-05-02", "Malware", "unheard of"),
        ("2020-02-30", "Malware", "High"),
        ("2020-05-01", "malware", "High"),
    ),
    "attack_sessions": _rows(
        "ts attack_type data_compromised_gb",
        ("2022-01-01", "DDoS", 2.0),
        ("2023-01-01", "DDoS", NAN),
        ("2022-01-01", "Malware", 5.0),
        (None, "Malware", 100.0),
    ),
    "live_events": _rows(
        "attack_type data_gb",
        ("DDoS", NAN),
        ("New", None),
        ("DDoS", NAN),
        ("DDoS", 1.0),
        (None, None),
    ),
    "raw_logs": _rows(
        "source received_at line",
        (
            "ids",
            RECEIVED,
            '{"time":"2025-03-01T10:00:00Z","message":"ddos","level":"high","src_ip":"a"}',
        ),
        (
            "ids",
            RECEIVED,
            '{"time":7,"message":"DDoS","level":null,"src_ip":"a","flow":{"bytes_toserver":536870912}}',
        ),
        ("ids", RECEIVED, "{}"),
        ("mute", RECEIVED, "[]"),
    ),
    "upload_lines": _rows(
        "file_id dataset line_no line",
        (1, "events", 1, 'n,"x,y",flag,mixed,void'),
        (1, "events", 2, " -1 ,1e3,TRUE,1,"),
        (1, "events", 3, ",9223372036854775808,false,NaN,"),
        (1, "events", 4, "too,short"),
    ),
    "model_verdicts": _rows(
        "model actual predicted",
        ("m", "a", "a"),
        ("m", "a", "a"),
        ("m", "a", "c"),
        ("m", "b", "a"),
        ("m", "d", None),
    ),
}


def _event(attack_type: str | None, data_gb: float | None) -> tuple:
    return (None, attack_type, None, None, None, data_gb, *[None] * 7)


EXPECTED = {
    dashboard.kpis: [
        (1, 5, 0.006, 15e-9, 3, 5),
        (2, 1, 0.0, 5e-9, 1, 5),
        (3, 0, 0.0, 0.0, 0, 5),
    ],
    dashboard.attack_share: [
        (1, "DDoS", 3, 60.0),
        (1, "Malware", 1, 20.0),
        (1, "Other", 1, 20.0),
        (2, "DDoS", 1, 100.0),
    ],
    dashboard.avg_loss_by_attack: [
        (1, "DDoS", 2.0, 1),
        (1, "Malware", 2.0, 2),
        (1, "Other", None, 3),
        (2, "DDoS", None, 1),
    ],
    dashboard.incidents_by_industry: [
        (1, "Bank", 2, 1),
        (1, "Mine", 2, 2),
        (1, "bank", 1, 3),
        (2, "Bank", 1, 1),
    ],
    dashboard.severity_by_attack: [
        (1, "DDoS", 2.0, 1),
        (1, "Malware", 2.0, 2),
        (2, "DDoS", 4.0, 1),
    ],
    dashboard.data_by_attack: [
        (1, "Malware", 5.0, 1),
        (1, "DDoS", 2.0, 2),
        (2, "DDoS", 2.0, 1),
    ],
    dashboard.top_countries_by_loss: [
        (1, "A", 3.0, 1),
        (1, "B", 3.0, 2),
        (1, "C", 0.0, 3),
        (2, "B", 0.0, 1),
    ],
    dashboard.top_countries_by_incidents: [
        (1, "B", 3, 1),
        (1, "A", 1, 2),
        (1, "C", 1, 3),
        (2, "B", 1, 1),
    ],
    dashboard.filter_domains: [
        *[("year", year, rank) for rank, year in enumerate(["999", "2020", "2021"], 1)],
        *[
            ("attack_type", name, rank)
            for rank, name in enumerate(["DDoS", "Malware", "Other"], 1)
        ],
        *[
            ("target_industry", name, rank)
            for rank, name in enumerate(["Bank", "Mine", "Zoo", "bank"], 1)
        ],
    ],
    enrichment.impact_by_attack: [
        (None, 7.0, 1, 1),
        ("DDoS", 2.0, 15, 2),
        ("Malware", 2.0, None, 3),
        ("Other", None, None, 4),
    ],
    enrichment.yearly_totals: [
        (None, 7.0, 1),
        (999, None, 1),
        (2020, 6.0, 3),
        (2021, None, 1),
    ],
    enrichment.severity_vs_data: [
        (None, None, None),
        ("DDoS", 2.0, 2.0),
        ("Malware", 2.0, 5.0),
        ("Other", None, None),
    ],
    enrichment.stage_counts: [
        *zip(
            ["security_events"] * 4,
            ["loaded", "known_type", "usable_time", "profiled"],
            [6, 5, 4, 3],
            strict=True,
        ),
        *zip(
            ["attack_sessions"] * 4,
            ["loaded", "known_type", "usable_time", "profiled"],
            [4, 4, 3, 2],
            strict=True,
        ),
        ("incidents", "loaded", 6),
        ("incidents", "enriched", 6),
    ],
    uploads.infer_file_schemas: [
        (1, 1, "n", 1, "bigint"),
        (1, 2, "x,y", 2, "double"),
        (1, 3, "flag", 2, "boolean"),
        (1, 4, "mixed", 2, "string"),
        (1, 5, "void", 0, "string"),
    ],
    logs.log_fallback_counts: [("ids", 3, 1, 1, 1, 2, 2, 1, 3)],
    logs.log_key_inventory: [
        ("ids", None, "time", "string", 1),
        ("ids", None, "time", "number", 1),
        ("ids", None, "message", "string", 2),
        ("ids", None, "level", "string", 1),
        ("ids", None, "level", "null", 1),
        ("ids", None, "src_ip", "string", 2),
        ("ids", None, "flow", "object", 1),
        ("ids", "flow", "bytes_toserver", "number", 1),
    ],
    logs.log_source_profile: [
        ("ids", "DDoS", 2, 6.5, 0.5, 1, STATED, STATED),
        ("ids", "Malware", 1, 5.0, 0.0, 0, RECEIVED, RECEIVED),
    ],
    feed.drop_feed_replays: [
        (1, *_event("DDoS", NAN), 2),
        (2, *_event("New", None), 1),
        (4, *_event("DDoS", 1.0), 1),
        (5, *_event(None, None), 1),
    ],
    feed.live_vs_history: [
        ("DDoS", 3, 3, 75.0, 60.0, 1.25),
        ("Malware", 0, 1, 0.0, 20.0, 0.0),
        ("New", 1, 0, 25.0, 0.0, None),
        ("Other", 0, 1, 0.0, 20.0, 0.0),
    ],
    verdicts.confusion_matrix: [
        ("m", "a", ["a", "b", "c"], [2, 0, 1]),
        ("m", "b", ["a", "b", "c"], [1, 0, 0]),
        ("m", "c", ["a", "b", "c"], [0, 0, 0]),
    ],
    verdicts.per_class_metrics: [
        ("m", "a", 3, 2 / 3, 2 / 3, 2 / 3),
        ("m", "b", 1, 0.0, 0.0, 0.0),
        ("m", "c", 0, 0.0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, data, query):
    assert_same_rows(query(spark, data), EXPECTED[query])
