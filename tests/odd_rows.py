"""Small test tables made up almost entirely of edge-case values. All data is synthetic,
including the IP addresses and the deliberately malformed log and CSV lines.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import utc
from threatlens.schemas import KNOWN_ATTACK_TYPES, UPLOAD_FIELDS

NAN = float("nan")
ATTACK_TYPES = [
    *KNOWN_ATTACK_TYPES,
    *KNOWN_ATTACK_TYPES,
    "ddos",
    "DDoS ",
    "",
    "007",
    "a/b=c%20",
    "Suplantación",
    None,
]
COUNTRIES = [
    "Velmora",
    " Velmora",
    'The "Isles"',
    "Arvel, Republic of",
    "São",
    "São",
    "澪川国",
    "\U0001f310",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    "2021-05-01 10:00:00",
    "2022-05-01T10:00:00.123456",
    " 2021-03-14 02:30:00 ",
    "2022-01-01",
    "2021-12-31T23:30:00-05:00",
    "2022-01-01T00:30:00+02:00",
    "2022-01-01 00:00:00.5Z",
    "2021-02-30 10:00:00",
    "2021-05-01 25:00:00",
    "2021-05-01 10:00",
    "01/05/2021",
    "2021",
    "",
    None,
]
INVALID_NUMBERS = ["1e999", "NaN", "1,5", "1d", ""]
NUMBERS = [
    "7",
    " 7 ",
    "+2021",
    "2022.0",
    "2.021e3",
    "-.5",
    "5.",
    "2021.5",
    "3000000000",
    *INVALID_NUMBERS,
]


def _generate_rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _format_csv_line(rng: random.Random, cells: list) -> str:
    texts = [cell or "" for cell in cells]
    return ",".join(
        (
            '"' + t.replace('"', '""') + '"'
            if set(t) & set(',"') or rng.random() < 0.2
            else t
        )
        for t in texts
    )


def _generate_upload_lines(rng: random.Random) -> list[dict]:
    values_by_field = {
        "attack_type": ATTACK_TYPES,
        "ts": TIMESTAMP_STRINGS,
        "attack_severity": ["Low", "High", "3"],
        "outcome": ["Success", "Failure"],
    }
    values_by_type = {
        "string": ["a", "b", "a", "b", "", ' x\\,"y" '],
        "boolean": ["true", "FALSE", " true", "1", ""],
    }
    lines, file_id = [], 0
    for dataset, schema in UPLOAD_FIELDS.items():
        field_types = {field.name: field.dataType.simpleString() for field in schema}
        shuffled = rng.sample(schema.names, len(schema.names))
        for names in (
            schema.names,
            [*shuffled[2:], "Ticket", shuffled[3], ""],
            ["attack_type"],
        ):
            file_id += 1
            header = [
                "Kind, of attack" if name == "attack_type" and file_id % 2 else name
                for name in names
            ]
            choices = [
                values_by_field.get(name)
                or values_by_type.get(field_types.get(name, "string"), NUMBERS)
                for name in names
            ]
            body = [
                _format_csv_line(rng, [rng.choice(values) for values in choices])
                for _ in range(40)
            ]
            bad_lines = [
                "",
                " \t",
                body[0] + ",extra",
                body[1] + '"',
                '"cut',
                body[2],
                body[2],
            ]
            for line_no, line in enumerate(
                [_format_csv_line(rng, header), *body, *bad_lines], start=1
            ):
                lines.append(
                    {
                        "file_id": file_id,
                        "dataset": dataset,
                        "line_no": line_no,
                        "line": line,
                    }
                )
    lines += [
        {"file_id": 20, "dataset": "incidents", "line_no": 1, "line": "country,year"},
        {"file_id": 21, "dataset": "incidents", "line_no": 2, "line": "no header,2021"},
        {"file_id": 22, "dataset": "events", "line_no": 1, "line": '"event_id,ts'},
        {"file_id": 22, "dataset": "events", "line_no": 2, "line": "e1,2021-01-01"},
        {"file_id": 23, "dataset": "invoices", "line_no": 1, "line": "huge,flag"},
        {
            "file_id": 23,
            "dataset": "invoices",
            "line_no": 2,
            "line": "9223372036854775808,True",
        },
    ]
    sessions = [
        f",DDoS,,{size},2,9,1e1,Success,{system},b,a,A,b "
        for size in (0, 7.5)
        for system in ("a", "unseen")
    ]
    for line_no, line in enumerate(
        [",".join(UPLOAD_FIELDS["sessions"].names), *sessions], start=1
    ):
        lines.append(
            {"file_id": 24, "dataset": "sessions", "line_no": line_no, "line": line}
        )
    return rng.sample(lines, len(lines))


def _generate_log_lines(rng: random.Random) -> list[str]:
    messages = [
        "RANSOM note",
        "nosql",
        "Man In The Middle",
        "man in",
        "the middle",
        "\trojan",
        "SEÑUELO",
        'say "hi"',
        "",
        None,
        7,
    ]
    network_values = ["192.0.2.1", "192.0.2.2", "", None, 6, True]
    levels = [
        7.9,
        -3,
        0,
        4e10,
        "7",
        "+4",
        "7.5",
        "HIGH",
        " high",
        "low",
        "true",
        True,
        False,
        None,
        "",
        [3],
        {"a": 1},
    ]
    timestamps = [
        "2025-03-09T02:30:00.5-0500",
        "2025-03-01 00:00:00",
        "2025-02-30T00:00:00",
        "2025-03-01",
        0,
        "0",
        False,
        "",
        None,
        17,
    ]
    values_by_field = {
        "timestamp": timestamps,
        "time": timestamps,
        "severity": levels,
        "level": levels,
        "alert": [
            *messages,
            *[
                {key: message}
                for key in ("signature", "message", "ddos_score")
                for message in messages
            ],
        ]
        + [{"severity": level, "meta": {"tags": ["mitm"]}} for level in levels],
        "flow": [
            3,
            None,
            *[
                {"bytes_toserver": size}
                for size in (2**25, 3 * 2**25, "2.5e8", "x", True, None, [1])
            ],
        ],
        "rule": [{"level": 9}, "level"],
        "data": [{"srcip": "192.0.2.9", "dstip": None}, []],
        **dict.fromkeys(
            ["signature", "category", "event_type", "message"],
            [*messages, ["x", "Phishing"]],
        ),
        **dict.fromkeys(
            [
                "src_ip",
                "SRC_IP",
                "source_ip",
                "id.orig_h",
                "dest_ip",
                "dst_ip",
                "proto",
                "protocol",
            ],
            network_values,
        ),
        **dict.fromkeys(["country", "industry"], COUNTRIES),
    }
    json_lines = [
        json.dumps(
            {
                key: rng.choice(options)
                for key, options in values_by_field.items()
                if rng.random() < 0.3
            },
            ensure_ascii=n % 2 == 0,
        )
        for n in range(500)
    ]
    return [
        *json_lines,
        *[line[: rng.randrange(len(line))] for line in json_lines[:30]],
        *[
            "",
            " \t",
            "{}",
            " {} ",
            "null",
            "7",
            '"text"',
            "[{}]",
            "{}{}",
            "{} x",
            "{},{}",
            "{}]",
        ],
        *[
            "{'a':1}",
            '{"a":1,}',
            '{"a":NaN}',
            '{"severity":1,"severity":9}',
            "plain text",
        ],
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    start = utc("2025-03-08 22:00:00")
    timestamps = [start + timedelta(minutes=37 * step) for step in range(20)]
    measures = [0.0, 1.5, 2.0, 8.25, 30.0, 64.5, 100.0, 7.0, 3.0, NAN, None]
    categories = ["a", "b", "a", "b", "a", "A", "", "b ", "a", "b", None]
    live_events = _generate_rows(
        rng,
        150,
        ts=[
            *timestamps,
            timestamps[3] + timedelta(microseconds=5),
            utc("1969-12-31 23:59:59"),
            None,
        ],
        attack_type=ATTACK_TYPES,
        severity=[1, 5, 10, None],
        country=[*COUNTRIES, "two\nlines", "a\r\nb", "back\\slash\\"],
        industry=["#comment", "NULL", None],
        data_gb=[0.0001, 12.5, NAN, None],
        outcome=["Success", "success", "Failure", "Detected", None],
        source=["ids-core", None],
    )
    security_events = _generate_rows(
        rng,
        300,
        event_id=["e1", "e2", "e3", "", None],
        ts=TIMESTAMP_STRINGS,
        source_ip=["192.0.2.1", "192.0.2.1", " 192.0.2.1", "2001:db8::1", "", None],
        attack_type=ATTACK_TYPES,
        attack_severity=["Low", "Medium", "High", "Critical", "low", None],
        data_exfiltrated=[True, False, None, None],
    )
    feed_timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00",
        "2025-02-30 00:00:00",
        "timestamp",
        "",
    ]
    feed_choices = [
        feed_timestamps,
        ATTACK_TYPES,
        NUMBERS,
        COUNTRIES,
        COUNTRIES,
        NUMBERS,
        COUNTRIES,
        NUMBERS,
        *[COUNTRIES] * 6,
    ]
    feed_lines = [
        _format_csv_line(
            rng,
            [
                rng.choice(values)
                for values in feed_choices[: rng.choice([7, 8, 8, 13, 13, 14])]
            ],
        )
        for _ in range(200)
    ]
    keywords = [
        "señuelo",
        "NoSQL",
        ".*",
        'say "hi"',
        '":"',
        "in the",
        "score",
        "rojan",
        "nosql",
    ]
    return {
        "incidents": _generate_rows(
            rng,
            300,
            country=[*COUNTRIES, *"ABCDEFGHIJ"],
            year=[999, 2021, 2022, None],
            attack_type=ATTACK_TYPES,
            target_industry=["Lending", "lending", "Hospitals", "", None],
            financial_loss_m=[0.0, 1.5, 1.5, -2.0, 40.25, NAN, None],
            affected_users=[1, 2**40, None],
        ),
        "security_events": security_events + security_events[:10],
        "attack_sessions": _generate_rows(
            rng,
            600,
            ts=TIMESTAMP_STRINGS,
            attack_type=ATTACK_TYPES,
            attacker_ip=["198.51.100.1"] * 9 + [None],
            outcome=["Success", "Failure", "Success", "Failure", "Pending", None],
            **dict.fromkeys(
                ["data_compromised_gb", "attack_duration_min", "response_time_min"],
                measures,
            ),
            attack_severity=[5.0],
            user_role=["a"],
            **dict.fromkeys(
                [
                    "target_system",
                    "security_tools_used",
                    "industry",
                    "mitigation_method",
                ],
                categories,
            ),
        ),
        "live_events": live_events + live_events[:20],
        "raw_logs": [
            {
                "source": rng.choice(["ids", "IDS", ""]),
                "received_at": start + timedelta(seconds=1.75),
                "line": line,
            }
            for line in _generate_log_lines(rng)
        ],
        "feed_lines": [
            {"line": line} for line in [*feed_lines, "", '"cut', feed_lines[0]]
        ],
        "upload_lines": _generate_upload_lines(rng),
        "model_verdicts": _generate_rows(
            rng,
            300,
            model=["a", "b", "c"],
            actual=["Success", "Failure", "success", "Only actual", None],
            predicted=["Success", "Failure", "Only predicted", "", None],
            score=[-1.0, -0.0, 0.0, 0.5, 0.5, 3.0, float("inf"), NAN, None],
        )
        + [
            {
                "model": "one class",
                "actual": "Success",
                "predicted": "Success",
                "score": 1.0,
            },
            {"model": "silent"},
        ],
        "header_aliases": [
            {"header_text": "Kind, of attack", "field_name": "attack_type"}
        ],
        "keyword_rules": [
            {
                "rule_id": 100 - i,
                "keyword": keyword,
                "attack_type": f"Rule {i}",
            }
            for i, keyword in enumerate(keywords)
        ],
        "saved_filters": [
            {},
            {"year_from": 2022, "year_to": 2021},
            {"year_to": 2021, "attack_types": ["DDoS", "DDoS", "ddos", None, ""]},
            {"attack_types": []},
            {"attack_types": [None]},
            {"year_from": 2022, "industries": ["Lending", None, "Nowhere"]},
            {"industries": []},
        ],
    }
