"""Tests for parsing timestamps, numbers and CSV cells. All inputs, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import array, col, transform

from tests.support import records, utc
from threatlens.functions.csv_cells import split_record, unquote
from threatlens.functions.times import (
    event_year,
    feed_time,
    usable_time,
    format_utc_time,
    utc_day,
    utc_hour,
)
from threatlens.functions.values import to_double, to_flag, to_whole
from threatlens.schemas import INT, TEXT, build_schema
from threatlens.sources.tables import create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark, setting):
    setting("spark.sql.ansi.enabled", request.param)

    def evaluate(column_fn, texts):
        df = create_small_dataframe(
            spark, [(text,) for text in texts], build_schema(text=TEXT)
        ).repartition(2)
        return {
            row["text"]: row["value"]
            for row in records(df.withColumn("value", column_fn(col("text"))))
        }

    return evaluate


VALID_TIMESTAMPS = {
    "2024-02-29": "2024-02-29 00:00:00",
    "  2024-03-10 02:30:00 ": "2024-03-10 02:30:00",
    "2024-01-02T03:04:05.123456789": "2024-01-02 03:04:05.123456",
    "2024-01-01T00:00:00Z": "2024-01-01 00:00:00",
    "2023-12-31T22:00:00-05:00": "2024-01-01 03:00:00",
    "2024-01-01 01:00:00.5+0200": "2023-12-31 23:00:00.5",
    "0001-01-01": "0001-01-01 00:00:00",
}
INVALID_TIMESTAMPS = [
    *[
        "2023-02-29",
        "2024-13-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00+25:00",
    ],
    *[
        "2024",
        "2024-1-2",
        "10:00:00",
        "2024-01-01 10:00",
        "2024-01-01Z",
        "02/01/2024",
        "2024-01-01\n",
        "now",
        "",
        None,
    ],
]


def test_parses_timestamps_and_extracts_year(apply):
    expected = {text: utc(ts) for text, ts in VALID_TIMESTAMPS.items()} | dict.fromkeys(
        INVALID_TIMESTAMPS
    )
    assert apply(usable_time, expected) == expected
    assert apply(event_year, expected) == {
        text: ts and ts.year for text, ts in expected.items()
    }


def test_feed_time_accepts_only_one_format(apply):
    invalid = [
        "2025-03-09T02:30:00",
        "2025-03-09",
        " 2025-03-09 02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-02-30 00:00:00",
    ]
    expected = {"2025-03-09 02:30:00": utc("2025-03-09 02:30:00")} | dict.fromkeys(
        invalid
    )
    assert apply(feed_time, expected) == expected


def test_utc_truncation_rounds_down_before_and_after_epoch(apply):
    def extract_utc_parts(text):
        ts = usable_time(text)
        return array(
            utc_day(ts).cast("string"),
            format_utc_time(utc_hour(ts)),
            format_utc_time(ts),
        )

    expected = {
        "1969-12-31 23:59:59.5": ["1969-12-31", "23:00:00", "23:59:59"],
        "2025-03-01 00:05:09": ["2025-03-01", "00:00:00", "00:05:09"],
        None: [None, None, None],
    }
    assert apply(extract_utc_parts, expected) == expected


def test_parses_doubles(apply):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1d",
        "1,5",
        "$3",
        "1e",
        ".",
        "-",
        "\t1",
        "١",
        "",
    ]
    expected = {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "+5.": 5.0,
        "4.93E+00": 4.93,
    } | dict.fromkeys(invalid)
    assert apply(to_double, expected) == expected


def test_parses_integers_exactly_up_to_64_bits(apply):
    valid = {
        " +7 ": 7,
        "2019.0": 2019,
        "2.019e3": 2019,
        "0e999999999": 0,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    limits = {"9223372036854775807": 2**63 - 1, "-9223372036854775808.0": -(2**63)}
    invalid = [
        "2019.5",
        "9007199254740993.5",
        "9223372036854775808",
        "9223372036854775808.0",
        "1e-999999999",
        "1e99",
        "x",
    ]
    expected = valid | limits | dict.fromkeys(invalid)
    assert apply(to_whole, expected) == expected
    expected_int32 = {"2147483647": 2**31 - 1, "2147483648": None, "2147483648.0": None}
    assert apply(lambda text: to_whole(text, INT), expected_int32) == expected_int32


def test_parses_booleans(apply):
    expected = {"TRUE": True, "fAlse": False} | dict.fromkeys(
        [" true", "t", "1", "yes", ""]
    )
    assert apply(to_flag, expected) == expected


def _parse_cells(line):
    return transform(split_record(line), unquote)


def test_cells_round_trip_through_csv_writer(apply):
    rng, expected = random.Random(3), {}
    for _ in range(300):
        cells = [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(cells)
        expected[buffer.getvalue()] = cells
    assert apply(_parse_cells, expected) == expected


def test_malformed_quoting_returns_null(apply):
    lines = ['"open', 'a,"b"c', 'a"b,c', ' "a",b', '"a""']
    assert apply(_parse_cells, lines) == dict.fromkeys(lines)


def test_long_lines_are_parsed_without_truncation(apply):
    many_quotes = '"' + 'x""' * 100_000 + '"'
    many_cells = '"a",' * 50_000
    assert apply(_parse_cells, [many_quotes, many_cells]) == {
        many_quotes: ['x"' * 100_000],
        many_cells: ["a"] * 50_000 + [""],
    }
