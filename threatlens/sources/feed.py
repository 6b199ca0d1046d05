"""The live feed: an append-only CSV event log that supports multiple writers.

A feed is a :class:`~threatlens.sources.segments.SegmentStore` directory of CSV files with headers. External tools
may move complete 8- or 13-column CSV files into it, next to ``segments``. Past days can be *closed*
(compacted to Parquet), after which batch readers use the Parquet copy instead of listing that day's segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, substring_index
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from threatlens.functions.csv_cells import split_record, unquote
from threatlens.functions.values import empty_as_null, nan_as_null, parse_as
from threatlens.operators.shaping import evaluate_once
from threatlens.schemas import DOUBLE, FEED_FIELDS, TEXT, build_schema
from threatlens.sources import segments
from threatlens.sources.locations import (
    BOUNDED_BATCH_OPTIONS,
    ALL_FILES_OPTIONS,
    PathLike,
    join_path,
    is_hidden,
)
from threatlens.sources.segments import SEGMENTS, SegmentStore, glob_days_from
from threatlens.sources.tables import empty_table

# CSV header of a feed file. Writers that support only the first eight fields omit the rest.
FEED_HEADER = (
    "timestamp",
    "attack_type",
    "severity",
    "country",
    "industry",
    "data_GB",
    "outcome",
    "duration_min",
    "src_ip",
    "dst_ip",
    "protocol",
    "source",
    "raw_event_type",
)
FEED_COLUMN_COUNTS = (8, 13)

# Multiline CSV files aren't splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

_STORAGE_SCHEMA = build_schema(
    **{
        name: field.dataType
        for name, field in zip(FEED_HEADER, FEED_FIELDS, strict=True)
    }
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV ``line`` column into typed feed columns by position, preserving the other columns.

    Headers, truncated lines and lines with malformed quoting are dropped. Unparseable cells become null.
    """
    cells = col("cells")
    is_event = array_size(cells).isin(*FEED_COLUMN_COUNTS) & (
        unquote(get(cells, 0)) != FEED_HEADER[0]
    )
    raw_events = (
        evaluate_once(lines, cells=split_record(col("line")))
        .filter(is_event)
        .withColumns(
            {
                name: unquote(get(cells, index))
                for index, name in enumerate(FEED_FIELDS.names)
            }
        )
        .drop("line", "cells")
    )
    return raw_events.withColumns(
        {field.name: parse_as(col(field.name), field.dataType) for field in FEED_FIELDS}
    )


def first_open_day() -> str:
    """Return the earliest day that can still receive appends, allowing for hours of writer clock skew."""
    return segments.day_name(days_ago=1)


class LiveFeed:
    """Reader and writer for the live feed at ``path``."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._segments = SegmentStore(spark, path)
        self.root = self._segments.root
        self._closed = self.root / "_closed"

    def append(
        self, events: DataFrame, writer: str = "batch", segment_name: str | None = None
    ) -> bool:
        """Append events, creating the feed if needed. Columns missing from ``events`` are left empty.

        If ``segment_name`` already exists, this is a no-op and returns ``False``. Appends with a
        segment name are therefore idempotent and safe to retry after a failure.
        """
        if self.root.is_file():
            raise NotADirectoryError(
                f"{self.root.path} is a single file; move it into a folder and append to that"
            )
        feed_df = events.select(
            *[_feed_column(events, field.name, field.dataType) for field in FEED_FIELDS]
        )
        write_csv = (
            feed_df.toDF(*FEED_HEADER)
            .write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
            .csv
        )
        return self._segments.add(write_csv, writer, segment_name)[1]

    def read(self) -> DataFrame:
        """Read all events. The path may also be a single CSV file; a missing feed returns an empty DataFrame."""
        if self.root.is_file():
            return parse_feed_lines(self.spark.read.text(self.root.path).toDF("line"))
        events = empty_table(self.spark, FEED_FIELDS)
        compacted_days = self._closed.names()
        if compacted_days:
            compacted_events = self.spark.read.schema(FEED_FIELDS).parquet(
                *[join_path(self._closed, day) for day in compacted_days]
            )
            events = events.union(compacted_events)
        if day_paths := [
            join_path(self._segments.folder, day)
            for day in self._segments.folder.names()
            if day not in compacted_days
        ]:
            events = events.union(
                _read_segments(self.spark.read, day_paths).drop("writer")
            )
        if external_paths := [
            join_path(self.root, name)
            for name in self.root.names()
            if not is_hidden(name) and name != SEGMENTS
        ]:
            events = events.union(
                parse_feed_lines(
                    self.spark.read.text(external_paths, recursiveFileLookup=True).toDF(
                        "line"
                    )
                )
            )
        return events

    def stream(self, from_day: str | None = None, **options: object) -> DataFrame:
        """Read the feed as a stream with a ``writer`` column, which is null for external files.

        Segments for days before ``from_day`` are neither listed nor read.
        """
        day_glob = join_path(
            self._segments.folder.make_folder(),
            glob_days_from(from_day) if from_day else "*",
        )
        segment_events = _read_segments(
            self.spark.readStream.options(**BOUNDED_BATCH_OPTIONS | options), day_glob
        )
        external_lines = self.spark.readStream.options(
            **ALL_FILES_OPTIONS | options
        ).text(join_path(self.root, _glob_visible_except(SEGMENTS)))
        return segment_events.unionByName(
            parse_feed_lines(external_lines.toDF("line")), allowMissingColumns=True
        )

    def close_days(self) -> None:
        """Compact each completed day to Parquet, retaining its segments for streams that haven't read them yet."""
        compacted_days = self._closed.names()
        for day in self._segments.folder.names():
            if day < first_open_day() and day not in compacted_days:
                events = _read_segments(
                    self.spark.read, join_path(self._segments.folder, day)
                ).drop("writer")
                self._segments.out_of_sight(
                    events.hint("rebalance").write.parquet
                ).rename_to(self._closed / day)


def _read_segments(
    reader: DataFrameReader | DataStreamReader, day_paths: str | list[str]
) -> DataFrame:
    csv_reader = reader.schema(_STORAGE_SCHEMA).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    writer = substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1)
    return (
        csv_reader.csv(day_paths).select("*", writer).toDF(*FEED_FIELDS.names, "writer")
    )


def _glob_visible_except(name: str) -> str:
    """Build a glob for non-hidden entries except ``name``: those with a differing character, shorter or longer."""
    mismatch_patterns = [
        f"{name[:index]}[!{char}{'' if index else '_.'}]*"
        for index, char in enumerate(name)
    ]
    return (
        "{"
        + ",".join(
            [
                *mismatch_patterns,
                *(name[:length] for length in range(1, len(name))),
                f"{name}?*",
            ]
        )
        + "}"
    )


def _feed_column(events: DataFrame, name: str, data_type: DataType) -> Column:
    value = (col(name) if name in events.columns else lit(None)).cast(data_type)
    if data_type == TEXT:
        return empty_as_null(value)
    return nan_as_null(value) if data_type == DOUBLE else value


def read_live_feed(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the feed at ``path`` as a typed 13-column DataFrame, which is empty if the feed doesn't exist."""
    return LiveFeed(spark, path).read()


def append_live_feed(events: DataFrame, path: PathLike, writer: str = "batch") -> None:
    """Append events to the feed at ``path``, preserving existing rows."""
    LiveFeed(events.sparkSession, path).append(events, writer)
