"""Tests for reading uploaded CSV files. The files and their deliberately malformed lines are synthetic."""

import pytest

from tests.support import (
    assert_matches_sql,
    physical_plan,
    records,
    table,
    collect_sorted_tuples,
)
from threatlens.operators import shaping
from threatlens.operators.uploads import validate_dataset_lines
from threatlens.plans import uploads
from threatlens.queries import uploads as upload_queries
from threatlens.queries import uploads_sql
from threatlens.schemas import DOUBLE, TEXT, SchemaError, build_schema
from threatlens.sources.tables import read_table
from threatlens.sources.text_files import read_csv, read_numbered_lines

FILES = {
    1: [
        'Año,"country",Ticket,year',
        '2020.0,"A, ""B""",x,1999',
        'n/a,"",x,1999',
        "",
        "2020,short",
        '2020,"open,x,1',
    ],
    2: ["financial_loss_m"],
    3: ['"open', "1"],
}


@pytest.fixture
def lines(spark):
    rows = [
        {"file_id": file_id, "dataset": "incidents", "line_no": line_no, "line": line}
        for file_id, file_lines in FILES.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return table(spark, "upload_lines", rows)


@pytest.fixture
def aliases(spark):
    return table(
        spark, "header_aliases", [{"header_text": "Año", "field_name": "year"}]
    )


def test_load_casts_values_and_counts_skipped_lines(lines, aliases):
    result = uploads.load_files(lines, aliases, "incidents")
    typed_df = result.rows.select("line_id", "year", "country", "attack_type")
    assert collect_sorted_tuples(typed_df) == [
        (2, 2020, 'A, "B"', None),
        (3, None, None, None),
    ]
    assert result.lines == {
        "accepted": 2,
        "blank": 1,
        "wrong_width": 1,
        "badly_quoted": 1,
        "no_header": 1,
    }
    assert result.left_out == 4


def test_validation_reports_errors_and_quarantines_lines(
    spark, lines, aliases, tmp_path
):
    first_report, second_report = records(
        uploads.validate_uploads(lines, aliases, tmp_path / "held").orderBy("file_id")
    )
    assert first_report["ignored_headers"] == ["Ticket", "year"]
    assert [
        first_report[f"{category}_lines"]
        for category in ("data", "blank", "rejected", "accepted")
    ] == [5, 1, 2, 2]
    assert (
        second_report["data_lines"],
        len(second_report["missing_columns"]),
        second_report["valid"],
    ) == (0, 9, False)
    quarantined_df = spark.read.parquet(str(tmp_path / "held")).select(
        "file_id", "line_no", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [
        (1, 5, "wrong_width"),
        (1, 6, "badly_quoted"),
        (3, 2, "no_header"),
    ]


def test_load_matches_sql_when_broadcast_limit_is_exceeded(
    spark, odd_dir, lines, aliases, monkeypatch
):
    assert "BroadcastHashJoin" in physical_plan(
        validate_dataset_lines(lines, aliases, "incidents")
    )
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in physical_plan(
        validate_dataset_lines(lines, aliases, "incidents")
    )
    assert_matches_sql(
        upload_queries.load_event_files(spark, odd_dir),
        uploads_sql.LOADED_EVENTS,
        odd_dir,
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "a.csv").write_text(
        "".join(f"a{line_no}\n" for line_no in range(1, 1001))
    )
    (tmp_path / "b.csv").write_text("b1\n\nb3")
    expected_a = [
        (99 + line_no, 100, line_no, f"a{line_no}") for line_no in range(1, 1001)
    ]
    expected_b = [(1100, 1100, 1, "b1"), (1101, 1100, 2, ""), (1102, 1100, 3, "b3")]
    assert (
        collect_sorted_tuples(read_numbered_lines(spark, tmp_path, first_id=100))
        == expected_a + expected_b
    )


def test_import_creates_table_from_files_with_standard_headers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Country,Attack Type,Financial Loss (in Million $)\r\nVelmora,DDoS,1.5\r\n",
        "utf-8-sig",
    )
    uploads.import_files(spark, tmp_path / "in.csv", "incidents", tmp_path / "data")
    incidents = read_table(spark, tmp_path / "data", "incidents")
    typed_df = incidents.select(
        "incident_id", "country", "attack_type", "financial_loss_m"
    )
    assert collect_sorted_tuples(typed_df) == [(2, "Velmora", "DDoS", 1.5)]


def test_import_requires_multiline_option_for_embedded_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'Event ID,a.b,Threat Intelligence,Data Exfiltrated\ne1,x,"two\n""lines""",True\n'
    )
    with pytest.raises(SchemaError, match="2 lines are badly quoted"):
        uploads.import_files(spark, tmp_path / "in.csv", "events", tmp_path / "data")
    uploads.import_files(
        spark, tmp_path / "in.csv", "events", tmp_path / "data", multiline=True
    )
    events = read_table(spark, tmp_path / "data", "security_events")
    typed_df = events.select("event_id", "ts", "threat_intel", "data_exfiltrated")
    assert collect_sorted_tuples(typed_df) == [("e1", None, 'two\n"lines"', True)]


def test_read_csv_with_and_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name,loss\n"a, ""b""",1.5\nc,\n')
    inferred_df = read_csv(spark, tmp_path / "in.csv")
    assert inferred_df.dtypes == [("name", "string"), ("loss", "double")]
    explicit_schema_df = read_csv(
        spark, tmp_path / "in.csv", build_schema(name=TEXT, loss=DOUBLE)
    )
    assert (
        collect_sorted_tuples(explicit_schema_df)
        == collect_sorted_tuples(inferred_df)
        == [('a, "b"', 1.5), ("c", None)]
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, tmp_path / "in.csv", build_schema(loss=DOUBLE, name=TEXT)
        ).collect()
