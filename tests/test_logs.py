"""Tests for JSON and plain-text log normalization. All log lines, including corrupted ones, are synthetic."""

import json
import random

import pytest

from tests.support import (
    records,
    run_sql,
    get_supplied_data_dir,
    table,
    collect_sorted_tuples,
    utc,
)
from threatlens.operators import logs
from threatlens.operators.log_quality import key_inventory
from threatlens.operators.text_logs import normalize_text_logs
from threatlens.plans.logs import audit_logs, ingest_log_files
from threatlens.plans.quarantine import COPIES_PER_PAGE, quarantine_rejected_lines
from threatlens.queries.logs import normalize_text_logs as text_events
from threatlens.sources.feed import FEED_HEADER, read_live_feed
from threatlens.sources.text_files import read_json_logs

RECEIVED = utc("2025-01-01 00:10:00")

DEFAULTS = {
    "ts": RECEIVED,
    "attack_type": "Malware",
    "severity": 5,
    "country": "Unknown",
    "industry": "Unknown",
    "data_gb": 0.0,
    "outcome": "Detected",
    "duration_min": 0,
    "src_ip": None,
    "dst_ip": None,
    "protocol": None,
    "source": "ids",
    "raw_event_type": "unknown",
}

# Maps each input line to the expected event fields that differ from DEFAULTS.
JSON_CASES = {
    "{}": {},
    '{"message":"trojan drops ransom note"}': {"attack_type": "Ransomware"},
    '{"message":"MySQL login"}': {"attack_type": "SQL Injection"},
    '{"message":"man-in-the-middle"}': {},
    '{"signature":"man in","category":"the middle"}': {},
    '{"note":"ransom","Message":"ransom"}': {},
    '{"category":["x","PHISH"]}': {"attack_type": "Phishing"},
    '{"alert":{"ddos_score":0}}': {"attack_type": "DDoS"},
    '{"alert":{"a":{"b":["\\u006ditm"]}}}': {"attack_type": "Man-in-the-Middle"},
    '{"alert":{"a":"\\ransom"}}': {"attack_type": "Ransomware"},
    '{"message":"\\ransom"}': {},
    '{"alert":{"a":"ransom","a":"quiet"}}': {},
    '{"alert":"denial"}': {"attack_type": "DDoS"},
    '{"signature":"ransom","alert":{"signature":"phish"}}': {"attack_type": "Phishing"},
    '{"message":"ransom","alert":{"message":null}}': {},
    '{"event_type":"ddos","alert":{"event_type":"x","country":"y"}}': {
        "raw_event_type": "ddos"
    },
    json.dumps({"message": "x " * 200_000 + "ransom"}): {"attack_type": "Ransomware"},
    '{"severity":7.9}': {"severity": 7},
    '{"severity":"7"}': {"severity": 7},
    '{"severity":"7.5"}': {},
    '{"severity":"CRITICAL"}': {"severity": 8},
    '{"severity":"low"}': {"severity": 2},
    '{"severity":" high"}': {},
    '{"severity":true}': {"severity": 1},
    '{"severity":"true"}': {},
    '{"severity":0}': {"severity": 1},
    '{"severity":"99999999999999999999999"}': {"severity": 10},
    '{"level":15}': {"severity": 10},
    '{"severity":null,"level":9}': {},
    '{"severity":1,"severity":9}': {"severity": 9},
    '{"severity":9,"severity":null}': {},
    '{"alert":{"severity":2},"level":9}': {"severity": 2},
    '{"alert":{"severity":null},"level":9}': {},
    '{"alert":"{\\"severity\\":2}","alert.severity":3}': {},
    '{"timestamp":"2024-01-02T03:04:05.678-0500"}': {"ts": utc("2024-01-02 03:04:05")},
    '{"timestamp":null,"time":"2024-01-02 03:04:05"}': {},
    '{"time":1704164645}': {"ts": None},
    '{"time":"0"}': {"ts": None},
    '{"time":0.0}': {},
    '{"flow":{"bytes_toserver":33554432}}': {"data_gb": 0.0312},
    '{"flow":{"bytes_toserver":100663296}}': {"data_gb": 0.0938},
    '{"flow":{"bytes_toserver":"2.5e8"}}': {"data_gb": 0.2328},
    '{"flow":{"bytes_toserver":"x"}}': {},
    '{"flow":3}': {},
    '{"src_ip":null,"source_ip":"a","dst_ip":"b","destination_ip":"c","protocol":6}': {
        "dst_ip": "b",
        "protocol": "6",
    },
    '{"country":null,"industry":"","event_type":[1,true]}': {
        "country": None,
        "industry": None,
        "raw_event_type": "[1,true]",
    },
}

REJECTED = {
    "blank": ["", " \t"],
    "non_object": ["null", "[1,2]", ' "text" ', "3.5", "[{}]"],
    "malformed": [
        *[
            '{"cut":',
            '{"message":"cut',
            "{}{}",
            "{} x",
            "{},{}",
            "{}]",
            "{}]}",
            '{}],"items":[{}',
        ],
        *["1,2", "[1] x", "plain", "{a:1}", "{} // note", '{"alert":{"a":tru},"b":1}'],
        *[
            "{'a':1}",
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\\q"}',
            '{"a":"\t"}',
            '{"a":[1,]}',
        ],
        *[
            '{"severity":NaN}',
            '{"message":"\\q"}',
            '{"message":"\t"}',
            '{"alert":{"a":1,}}',
        ],
    ],
}

TEXT_CASES = {
    "<132>Dec 31 23:59:58 mysql.test filter: BLOCK src=192.0.2.1 dst=192.0.2.2 proto=tcp len=33554432": {
        "ts": utc("2024-12-31 23:59:58"),
        "data_gb": 0.0312,
        "src_ip": "192.0.2.1",
        "dst_ip": "192.0.2.2",
        "protocol": "tcp",
        "raw_event_type": "block",
    },
    "Jan  1 00:05:00 gate sshd[7]: phishing relay refused from 2001:db8::7 port 22": {
        "ts": utc("2025-01-01 00:05:00"),
        "attack_type": "Phishing",
        "src_ip": "2001:db8::7",
        "raw_event_type": "sshd",
    },
    "<34>1 2024-10-11T22:14:15.003Z gate kernel - - - IN=eth0 SRC=192.0.2.3 PROTO=UDP": {
        "ts": utc("2024-10-11 22:14:15"),
        "severity": 8,
        "src_ip": "192.0.2.3",
        "protocol": "UDP",
        "raw_event_type": "kernel",
    },
    '<191>date=2024-05-06 time=07:08:09 natsrc=192.0.2.9 action="Deny" level=high srccountry="Port Vel" msg=DDoS': {
        "ts": utc("2024-05-06 07:08:09"),
        "attack_type": "DDoS",
        "severity": 8,
        "country": "Port Vel",
        "raw_event_type": "deny",
    },
    "<7>Feb 30 00:00:00 gate cron: tick": {
        "ts": None,
        "severity": 1,
        "raw_event_type": "cron",
    },
    "log rotated": {},
    '<788>Jan 01 00:06:00 gate msg="a \\" src=192.0.2.7" nat_src=192.0.2.8 src= src=192.0.2.4 proto="a\\"b"': {
        "ts": utc("2025-01-01 00:06:00"),
        "src_ip": "192.0.2.4",
        "protocol": 'a"b',
    },
    "<199>2024-02-29T01:02:03.5+02:00 sql.test portal[7]: up": {
        "ts": utc("2024-02-29 01:02:03"),
        "raw_event_type": "portal",
    },
}


def _lines(spark, lines):
    received_at = RECEIVED.replace(microsecond=750_000)
    rows = [
        {"source": "ids", "received_at": received_at, "line": line} for line in lines
    ]
    return table(spark, "raw_logs", rows).repartition(2)


def _assert_events(events, cases):
    events_by_id = {row.pop("line_id"): row for row in records(events)}
    assert len(events_by_id) == len(cases)
    for line_id, (line, overrides) in enumerate(cases.items(), start=1):
        assert events_by_id[line_id] == DEFAULTS | overrides, line[:200]


def test_normalizes_json_lines_to_events(spark):
    rejected = [line for lines in REJECTED.values() for line in lines]
    _assert_events(
        logs.normalize_logs(_lines(spark, [*JSON_CASES, *rejected])), JSON_CASES
    )


def test_normalizes_text_lines_to_events(spark):
    non_text_lines = ["", "{}", '{"cut":', '[{"cut', "null", '"quoted"']
    _assert_events(
        normalize_text_logs(_lines(spark, [*TEXT_CASES, *non_text_lines])), TEXT_CASES
    )


def test_normalization_preserves_firewall_fields(spark):
    data_dir = get_supplied_data_dir("sf0.01")
    events = {row["line_id"]: row for row in records(text_events(spark, data_dir))}
    firewall_rows = run_sql(
        "SELECT line_id, line FROM raw_logs WHERE line LIKE '<%'", data_dir
    ).to_pylist()
    assert firewall_rows
    for row in firewall_rows:
        fields = dict(token.split("=") for token in row["line"].split() if "=" in token)
        event = events[row["line_id"]]
        assert (event["src_ip"], event["dst_ip"], event["protocol"]) == (
            fields["src"],
            fields["dst"],
            fields["proto"],
        )
        assert event["data_gb"] == round(int(fields["len"]) / 2**30, 4)
        assert f"{event['ts'].day} {event['ts']:%H:%M:%S}" in row["line"]


@pytest.mark.parametrize("parse", [logs.parse_lines, logs.parse_log_lines])
def test_parse_status_is_independent_of_extracted_keys(spark, parse):
    expected = {
        line: status for status, lines in REJECTED.items() for line in lines
    } | {' {"a":1,"a":2}\t': "accepted"}
    assert (
        dict(
            collect_sorted_tuples(
                parse(_lines(spark, expected)).select("line", "status")
            )
        )
        == expected
    )
    assert logs.parse_json_records(_lines(spark, expected)).count() == 1


def _reference_parse_status(line):
    if not line.strip():
        return "blank"
    try:
        return (
            "accepted"
            if isinstance(json.loads(line, parse_constant=int), dict)
            else "non_object"
        )
    except ValueError:
        return "malformed"


def test_parse_status_of_fuzzed_lines_matches_strict_parser(spark):
    rng, expected = random.Random(9), {}
    seed_lines = [line for line in JSON_CASES if len(line) < 200] + REJECTED[
        "non_object"
    ]
    for _ in range(20_000):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(1, 3)):
            start = rng.randrange(len(line) + 1)
            line = (
                line[:start]
                + rng.choice(["", *'{}[]",:\\ \t-+.e0é\x00'])
                + line[start + rng.randrange(3) :]
            )
        expected[line] = _reference_parse_status(line)
    lines = _lines(spark, expected)
    for parse in (logs.parse_lines, logs.parse_log_lines):
        assert (
            dict(collect_sorted_tuples(parse(lines).select("line", "status")))
            == expected
        )
    accepted_count = list(expected.values()).count("accepted")
    assert (
        len(records(logs.normalize_logs(lines)))
        == logs.parse_json_records(lines).count()
        == accepted_count
    )


def test_pathological_lines_do_not_fail_job(spark):
    def make_nested_json(depth):
        return (
            '{"alert":'
            + '{"a":[' * (depth // 2)
            + '"ransom"'
            + "]}" * (depth // 2)
            + "}"
        )

    parseable = [
        make_nested_json(980),
        '{"alert":{"a":1e999,"b":"\\nransom"},"severity":1e999,"flow":{"bytes_toserver":1e999}}',
        '{"message":"\\ud800 ransom \\u0000","severity":-1e999,"":{"":0}}',
        json.dumps({"alert": {str(i): "ransom" for i in range(50_000)}}),
    ]
    lines = _lines(
        spark,
        [
            *parseable,
            make_nested_json(100_000),
            "[" * 100_000,
            "<1>" + "a=" * 100_000,
            " " * 100_000 + "x",
        ],
    )
    assert [row["attack_type"] for row in records(logs.normalize_logs(lines))] == [
        "Ransomware"
    ] * len(parseable)
    assert records(key_inventory(lines))
    assert len(records(normalize_text_logs(lines))) == 2


def test_keys_keywords_and_default_attack_are_configurable(spark):
    keys = logs.STANDARD_KEYS.extended(src_ip=["SRC_IP", ("net", "peer", "it's")])
    lines = _lines(
        spark,
        [
            '{"SRC_IP":"a","message":"ÉCLAIR"}',
            '{"net":{"peer":{"it\'s":"b"}},"message":"ransom"}',
        ],
    )
    events = logs.normalize_logs(
        lines,
        logs.LogRules(keys, keywords=[("Éclair", "Pastry")], default_attack="Other"),
    )
    assert collect_sorted_tuples(events.select("src_ip", "attack_type")) == [
        ("a", "Pastry"),
        ("b", "Other"),
    ]


@pytest.mark.parametrize("unrelated", [0, 497, 498, 2000])
def test_classification_is_independent_of_unrelated_rules(spark, unrelated):
    keywords = ["null", '"user"', 'say "hi"', *(f"never:{i}" for i in range(unrelated))]
    rules = table(
        spark,
        "keyword_rules",
        [
            {"keyword": keyword, "attack_type": keyword}
            for keyword in [*keywords, "last"]
        ],
    )
    lines = _lines(
        spark,
        [
            '{"alert":{"user":null}}',
            '{"alert":{"a":"say \\"hi\\""}}',
            '{"alert":["Last"]}',
        ],
    )
    expected = [(1, None, "Malware"), (2, 3, 'say "hi"'), (3, unrelated + 4, "last")]
    assert collect_sorted_tuples(logs.classify_by_rules(lines, rules)) == expected
    events = logs.normalize_logs(lines, logs.build_site_rules(rules))
    assert collect_sorted_tuples(events.select("line_id", "attack_type")) == [
        row[::2] for row in expected
    ]


def test_explain_attack_types_matches_keywords_after_json_decoding(spark):
    lines = _lines(
        spark, ['{"alert":{"a":"\\ransom"}}', '{"alert":{"a":"\\u0072ansom"}}']
    )
    assert collect_sorted_tuples(
        logs.explain_attack_types(lines).select("line_id", "keyword")
    ) == [(1, None), (2, "ransom")]


def test_non_string_values_are_serialized_as_canonical_json(spark):
    events = logs.normalize_logs(
        _lines(spark, ['{"proto":6.0,"src_ip":10.10,"dst_ip":{"b": 1, "a": [true]}}'])
    )
    assert collect_sorted_tuples(events.select("protocol", "src_ip", "dst_ip")) == [
        ("6", "10.1", '{"a":[true],"b":1}')
    ]


def test_lines_exceeding_parser_limits_are_quarantined(spark, tmp_path):
    audit_logs(
        _lines(spark, ['{"a":' * 1200 + "1" + "}" * 1200, '{"a":' + "9" * 1200 + "}"]),
        tmp_path / "held",
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "held")).select("reason")
        )
        == [("malformed",)] * 2
    )


def test_quarantine_stores_rejected_lines_with_reason(spark, tmp_path):
    counts = audit_logs(_lines(spark, ["{}", "", "[1]", "{"]), tmp_path / "quarantine")
    assert collect_sorted_tuples(counts) == [("ids", 4, 1, 1, 1, 1)]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(quarantined.select("line_id", "line", "reason")) == [
        (3, "[1]", "non_object"),
        (4, "{", "malformed"),
    ]


def test_quarantine_keeps_all_copies_of_heavily_duplicated_line(spark, tmp_path):
    # A synthetic truncated line with too many duplicates to fit in a single row.
    line = '{"cut' + "x" * 17_000
    num_copies = 2 * COPIES_PER_PAGE + 1
    lines = spark.range(num_copies).selectExpr(
        "'ids' AS source", "'malformed' AS status", f"'{line}' AS line"
    )
    counts = quarantine_rejected_lines(
        lines, lines["status"] == "malformed", ["source"], ["line"], tmp_path / "held"
    )
    quarantined = spark.read.parquet(str(tmp_path / "held"))
    assert (
        collect_sorted_tuples(counts)
        == collect_sorted_tuples(quarantined.groupBy("source", "reason").count())
        == [("ids", "malformed", num_copies)]
    )
    assert quarantined.first()["line"] == line


def test_text_normalization_failure_appends_no_json_events(
    spark, tmp_path, monkeypatch
):
    def normalize_with_failure(lines, rules):
        return logs.normalize_logs(lines, rules).filter(
            "assert_true(source IS NULL, 'disk full') IS NULL"
        )

    monkeypatch.setattr(
        "threatlens.plans.logs.normalize_text_logs", normalize_with_failure
    )
    (tmp_path / "mixed.log").write_text('{"message":"ransom"}\nplain text\n')
    with pytest.raises(Exception, match="disk full"):
        ingest_log_files(
            spark, tmp_path / "mixed.log", tmp_path / "feed", with_text=True
        )
    assert read_live_feed(spark, tmp_path / "feed").isEmpty()


def test_log_files_are_appended_to_feed_with_csv_header(spark, tmp_path):
    log_file = tmp_path / "sensor.json"
    feed_dir = tmp_path / "feed"
    log_file.write_bytes(b'{"message":"ransom \xff"}\r\n\n[1]\n{"cut\n')
    counts = ingest_log_files(spark, log_file, feed_dir)
    assert counts == {
        "total_lines": 4,
        "accepted_lines": 1,
        "blank_lines": 1,
        "non_object_lines": 1,
        "malformed_lines": 1,
    }
    ingest_log_files(spark, log_file, feed_dir, source="ids")
    events = read_live_feed(spark, feed_dir).select("source", "attack_type")
    assert collect_sorted_tuples(events) == [
        ("custom", "Ransomware"),
        ("ids", "Ransomware"),
    ]
    assert {path.read_text().splitlines()[0] for path in feed_dir.rglob("part-*")} == {
        ",".join(FEED_HEADER)
    }
    assert read_json_logs(spark, log_file).count() == 1
