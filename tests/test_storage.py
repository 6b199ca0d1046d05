"""Tests for datasets, the feed, snapshots and the workspace, including recovery from interrupted writes."""

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    table,
    collect_sorted_tuples,
    utc,
)
from threatlens.plans import merges
from threatlens.plans.inputs import HistoricalInputs
from threatlens.schemas import FEED_FIELDS, INT, LONG, TEXT, build_schema
from threatlens.sources import partitioned
from threatlens.sources.enriched import (
    materialize_if_missing,
    read_enriched,
    read_enriched_with_origin,
    write_enriched,
)
from threatlens.sources.feed import LiveFeed, append_live_feed, read_live_feed
from threatlens.sources.locations import Location
from threatlens.sources.partitioned import (
    DatasetError,
    PartitionedDataset,
    DatasetState,
)
from threatlens.sources.snapshots import Snapshot
from threatlens.sources.tables import create_small_dataframe
from threatlens.sources.workspace import new_workspace_path, get_workspace_root

SCHEMA = build_schema(key=LONG, kind=TEXT, year=INT, note=TEXT)
STORED_ROWS = [
    (1, "a", 2020, "one"),
    (2, "a", 2020, None),
    (3, "it's/b ", 2021, "three"),
    (4, None, None, "four"),
]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


@pytest.fixture
def dataset(spark, rows, tmp_path):
    dataset = PartitionedDataset(spark, tmp_path, SCHEMA, ["kind", "year"])
    dataset.replace(rows(*STORED_ROWS))
    return dataset


def test_replace_does_not_overwrite_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "thesis.txt").write_text("irreplaceable")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            PartitionedDataset(spark, path, SCHEMA, ["kind"]).replace(
                rows(*STORED_ROWS)
            )
    assert (tmp_path / "thesis.txt").read_text() == "irreplaceable"


def test_failed_write_or_audit_preserves_existing_dataset(dataset, rows):
    new_df = rows((5, "a", 2020, "five"))
    with pytest.raises(Exception, match="failed on purpose"):
        dataset.replace(
            new_df.repartition(1).withColumn(
                "note", raise_error("failed on purpose").cast(TEXT)
            )
        )
    with pytest.raises(SimulatedJobFailure):
        dataset.replace(new_df, audit=stop)
    dataset.recover()
    assert collect_sorted_tuples(dataset.read()) == STORED_ROWS


@pytest.mark.parametrize(
    "kind", ["x" * 251, "/" * 84, "é" * 126, "__HIVE_DEFAULT_PARTITION__"]
)
def test_invalid_partition_value_is_rejected(dataset, rows, kind):
    for write in (dataset.replace, lambda df: dataset.upsert(df, "key")):
        with pytest.raises(DatasetError, match=f"the kind '{kind}'"):
            write(rows((5, kind, 2020, "five")))
    assert collect_sorted_tuples(dataset.read()) == STORED_ROWS


def test_recover_completes_replace_interrupted_between_renames(
    dataset, rows, monkeypatch
):
    original_rename = Location.rename_to
    max_length_row = (5, "x" * 250, 2020, "five")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            Location,
            "rename_to",
            lambda src, dst: (stop if dst is dataset.root else original_rename)(
                src, dst
            ),
        )
        dataset.replace(rows(max_length_row))
    dataset.recover()
    assert collect_sorted_tuples(dataset.read()) == [max_length_row]


def test_upsert_appends_new_rows_and_skips_unchanged_ones(dataset, rows, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path)
    dataset.upsert(rows(STORED_ROWS[1], STORED_ROWS[3], (5, "a", 2020, "five")), "key")
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert (
        mtimes_before.items() < mtimes_after.items()
        and len(mtimes_after) == len(mtimes_before) + 1
    )
    dataset.upsert(rows(STORED_ROWS[1], (5, "a", 2020, "five")), "key")
    assert get_data_file_mtimes(tmp_path) == mtimes_after
    assert collect_sorted_tuples(dataset.read()) == [
        *STORED_ROWS,
        (5, "a", 2020, "five"),
    ]


@pytest.mark.parametrize("listed", [10, 0])
def test_upsert_rewrites_only_changed_partitions(
    dataset, rows, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(partitioned, "MAX_LISTED_PARTITIONS", listed)
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if not path.startswith("kind=a/")
    }
    dataset.upsert(rows((2, "a", 2020, "changed")), "key")
    assert collect_sorted_tuples(dataset.read()) == [
        STORED_ROWS[0],
        (2, "a", 2020, "changed"),
        *STORED_ROWS[2:],
    ]
    assert unaffected_mtimes.items() < get_data_file_mtimes(tmp_path).items()


def test_upsert_removes_moved_rows_from_old_partitions(dataset, rows):
    moved_rows = [(3, "a", 2020, "three"), (4, "c", None, "four")]
    dataset.upsert(rows(*moved_rows), "key")
    assert collect_sorted_tuples(dataset.read()) == [*STORED_ROWS[:2], *moved_rows]


def test_upsert_interrupted_between_delete_and_rename_loses_no_data(
    dataset, rows, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PartitionedDataset, "_apply", stop)
        dataset.upsert(rows((2, "a", 2020, "changed")), "key")
    shutil.rmtree(tmp_path / "kind=a")
    assert dataset.state() == DatasetState.UNFINISHED
    with pytest.raises(DatasetError):
        dataset.read()
    dataset.upsert(rows((2, "a", 2020, "changed")), "key")
    assert collect_sorted_tuples(dataset.read()) == [
        STORED_ROWS[0],
        (2, "a", 2020, "changed"),
        *STORED_ROWS[2:],
    ]


def test_stale_task_output_from_interrupted_append_is_not_committed(
    dataset, rows, tmp_path
):
    new_df = rows((5, "a", 2020, "five"))
    new_df.write.partitionBy("kind", "year").parquet(
        str(tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000")
    )
    dataset.insert_new(new_df, "key")
    assert collect_sorted_tuples(dataset.read()) == [
        *STORED_ROWS,
        (5, "a", 2020, "five"),
    ]


def test_late_events_rewrite_only_affected_partitions_and_preserve_uploads(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "enriched"
    ledger_path = tmp_path / "ledger"
    event = {
        "attack_type": "DDoS",
        "ts": "2020-01-01",
        "event_id": "e",
        "source_ip": "x",
        "attack_severity": "Low",
    }
    partitions = [
        {"attack_type": attack_type, "year": year}
        for attack_type in ("DDoS", "Malware")
        for year in (2020, 2021)
    ]
    incidents = table(spark, "incidents", partitions)
    events = table(spark, "security_events", [event])
    history = HistoricalInputs(incidents, events, table(spark, "attack_sessions", []))
    write_enriched(history.enriched(), path)
    upload_df = table(spark, "incidents", partitions[:1]).withColumnRenamed(
        "incident_id", "line_id"
    )
    merges.merge_incidents(upload_df, events, history.sessions, path)

    def build_late_event(line_id, **overrides):
        return table(spark, "security_events", [event | overrides]).selectExpr(
            "*", f"{line_id}L AS line_id"
        )

    mtimes_before = get_data_file_mtimes(path)
    first_batch = build_late_event(1, attack_severity="Critical").union(
        build_late_event(2, attack_type="Malware", ts="2021-01-01")
    )
    merges.merge_late_events(first_batch, events, path, ledger_path)
    mtimes_after = get_data_file_mtimes(path)
    unchanged_partitions = {
        name.rpartition("/")[0]
        for name, _ in mtimes_before.items() & mtimes_after.items()
    }
    assert unchanged_partitions == {
        "attack_type=DDoS/year=2021",
        "attack_type=Malware/year=2020",
    }
    fail_on_read_df = events.filter(raise_error("the history was read again").isNull())
    merges.merge_late_events(first_batch, fail_on_read_df, path, ledger_path)
    assert get_data_file_mtimes(path) == mtimes_after

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PartitionedDataset, "_apply", stop)
        merges.merge_late_events(
            build_late_event(3, source_ip="y"), fail_on_read_df, path, ledger_path
        )
    assert materialize_if_missing(spark, path, build=stop) == DatasetState.COMPLETE
    merged_df = read_enriched_with_origin(spark, path).filter(
        "attack_type = 'DDoS' AND year = 2020"
    )
    metrics_df = merged_df.select(
        "origin", "record_id", "event_count", "event_avg_severity", "event_unique_ips"
    )
    assert collect_sorted_tuples(metrics_df) == [
        ("history", 1, 3, 2.0, 2),
        ("upload", 1, 3, 2.0, 2),
    ]
    expected_ids = [(None, 1), (1, None), (2, None), (3, None), (4, None)]
    for df in (read_enriched(spark, path), spark.read.parquet(str(path))):
        assert (
            collect_sorted_tuples(df.select("incident_id", "line_id")) == expected_ids
        )

    duplicated_events = events.union(events)
    write_enriched(
        HistoricalInputs(incidents, duplicated_events, history.sessions).enriched(),
        path,
    )
    merges.merge_late_events(first_batch, duplicated_events, path, ledger_path)
    assert read_enriched(spark, path).filter("incident_id = 1").first().event_count == 4


def test_merge_into_unpublished_dataset_fails(spark, odd_dir, tmp_path):
    history = HistoricalInputs.read(spark, odd_dir)
    upload_df = history.incidents.withColumnRenamed("incident_id", "line_id")
    with pytest.raises(DatasetError, match="absent"):
        merges.merge_incidents(
            upload_df, history.events, history.sessions, tmp_path / "enriched"
        )


def test_archive_preserves_columns_and_appends_late_events_to_daily_partition(
    spark, tmp_path
):
    timestamps = [
        utc("2025-03-01 23:59:59"),
        utc("2025-03-02 00:00:00"),
        None,
        utc("2025-03-01 00:00:00"),
    ]
    events = table(
        spark, "live_events", [{"ts": ts, "country": ""} for ts in timestamps]
    )
    for batch_filter in ("live_id <= 2", "live_id >= 2", "true"):
        merges.archive_feed(events.filter(batch_filter), tmp_path)
    assert_same_rows(
        merges.feed_history(spark, tmp_path).read().drop("event_day"), events
    )
    assert (
        sum(
            name.startswith("event_day=2025-03-01")
            for name in get_data_file_mtimes(tmp_path)
        )
        == 2
    )


def test_feed_round_trips_special_characters(spark, tmp_path):
    # Synthetic random strings built from characters that need special handling in CSV.
    rng = random.Random(11)
    string_columns = [field.name for field in FEED_FIELDS if field.dataType == TEXT]
    records = [
        {
            name: "".join(rng.choices('a,"\\ \n\r\t#é', k=rng.randrange(1, 5)))
            for name in string_columns
        }
        for _ in range(400)
    ]
    events = table(
        spark,
        "live_events",
        [*records, {}, {"ts": utc("0999-01-01 00:00:00"), "data_gb": float("inf")}],
    )
    append_live_feed(events, tmp_path)
    assert_same_rows(read_live_feed(spark, tmp_path), events.drop("live_id"))


def test_feed_fills_missing_columns_with_nulls_and_reads_plain_files(spark, tmp_path):
    append_live_feed(
        table(spark, "live_events", [{"severity": 1}]).select(*FEED_FIELDS.names[:8]),
        tmp_path,
    )
    (tmp_path / "old.csv").write_text(
        "timestamp,a,b,c,d,e,f,g\r\n,,2,,,,,\r\n,,3,,,,,,,,,ids,\r\n"
    )
    assert collect_sorted_tuples(
        read_live_feed(spark, tmp_path).select("severity", "source")
    ) == [(1, None), (2, None), (3, "ids")]
    assert read_live_feed(spark, tmp_path / "old.csv").count() == 2
    missing_feed_df = read_live_feed(spark, tmp_path / "missing")
    assert (missing_feed_df.schema, missing_feed_df.count()) == (FEED_FIELDS, 0)


def test_feed_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    feed = LiveFeed(spark, tmp_path)
    events = table(spark, "live_events", [{"severity": 1}])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Location, "rename_to", stop)
        feed.append(events, "logs", "first")
    assert feed.read().count() == 0
    assert [feed.append(events, "logs", "first") for _ in range(2)] == [True, False]
    assert feed.read().count() == 1
    with pytest.raises(ValueError, match="can't name"):
        feed.append(events, "../elsewhere")


def test_snapshot_keeps_previous_version_until_publish_completes(
    spark, rows, tmp_path, monkeypatch
):
    snapshot = Snapshot(spark, tmp_path)
    assert snapshot.read() is None
    for batch_id, row in enumerate(STORED_ROWS[:3]):
        snapshot.publish(rows(row), f"batch-{batch_id}")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Location, "write_text", stop)
        snapshot.publish(rows(STORED_ROWS[3]), "batch-3")
    assert collect_sorted_tuples(snapshot.read()) == [STORED_ROWS[2]]
    assert snapshot.includes("batch-2") and not snapshot.includes("batch-3")


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_workspace_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_workspace_path(spark, "x") != new_workspace_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_workspace_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(cluster_session)
