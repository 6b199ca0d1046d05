"""Jobs that validate and load uploaded CSV files, and run enrichment with them as the only input."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, monotonically_increasing_id, zeroifnull

from threatlens.operators import uploads
from threatlens.operators.shaping import LookupTable, get_observed_metrics
from threatlens.plans.enrichment import PublishResult, publish_enriched
from threatlens.plans.inputs import HistoricalInputs
from threatlens.plans.quarantine import quarantine_rejected_lines
from threatlens.schemas import TABLE_SCHEMAS, SchemaError
from threatlens.session import side_by_side
from threatlens.sources.enriched import UPLOAD_ID
from threatlens.sources.locations import PathLike
from threatlens.sources.tables import (
    read_optional_table,
    read_table,
    create_small_dataframe,
    table_location,
)
from threatlens.sources.text_files import read_csv, read_upload_lines
from threatlens.sources.workspace import materialize, write_and_read_back

log = logging.getLogger(__name__)

_DATASET_TO_TABLE = {
    "incidents": "incidents",
    "events": "security_events",
    "sessions": "attack_sessions",
}


@dataclass(frozen=True)
class LoadResult:
    """The typed rows loaded from one dataset's files, and data line counts by status."""

    rows: DataFrame
    lines: dict[str, int]

    @property
    def left_out(self) -> int:
        return sum(self.lines.values()) - self.lines[uploads.ACCEPTED]


def read_aliases(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the header aliases from ``data_dir``, falling back to the standard mapping if the table is missing."""
    if table_location(spark, data_dir, "header_aliases").exists():
        return read_table(spark, data_dir, "header_aliases")
    return create_small_dataframe(
        spark, uploads.STANDARD_HEADERS.items(), TABLE_SCHEMAS["header_aliases"]
    )


def register_files(
    spark: SparkSession, input_path: PathLike, dataset: str, data_dir: PathLike
) -> None:
    """Append the lines of CSV files to the ``upload_lines`` table, with ids starting after the current maximum."""
    ((last_id,),) = (
        read_optional_table(spark, data_dir, "upload_lines")
        .agg(zeroifnull(F.max("line_id")))
        .collect()
    )
    lines = read_upload_lines(spark, input_path, dataset, first_id=last_id + 1)
    lines.write.mode("append").parquet(
        table_location(spark, data_dir, "upload_lines").path
    )


def import_files(
    spark: SparkSession,
    input_path: PathLike,
    dataset: str,
    data_dir: PathLike,
    multiline: bool = False,
) -> None:
    """Create a dataset's historical table from CSV files, assigning each row an id.

    Line breaks in quoted cells require ``multiline``. The files must then share one layout and can't
    be split across tasks. Without ``multiline``, such files raise ``SchemaError`` to avoid losing records.
    """
    aliases = read_aliases(spark, data_dir)
    if multiline:
        raw_rows = read_csv(
            spark,
            input_path,
            multiLine=True,
            inferSchema=False,
            recursiveFileLookup=True,
        )
        rows = uploads.cast_text_columns(raw_rows, aliases, dataset).withColumn(
            "line_id", monotonically_increasing_id()
        )
    else:
        result = load_files(
            read_upload_lines(spark, input_path, dataset), aliases, dataset
        )
        if badly_quoted_count := result.lines[uploads.BADLY_QUOTED]:
            raise SchemaError(
                f"{input_path}: {badly_quoted_count} lines are badly quoted; if cells hold line breaks, import as multiline"
            )
        rows = result.rows
    table_name = _DATASET_TO_TABLE[dataset]
    columns = [
        column if column in rows.columns else col("line_id").alias(column)
        for column in TABLE_SCHEMAS[table_name].names
    ]
    write_and_read_back(
        rows.select(*columns), table_location(spark, data_dir, table_name)
    )


def load_files(lines: DataFrame, aliases: DataFrame, dataset: str) -> LoadResult:
    """Parse one dataset's files into a typed table, counting skipped lines in the same pass."""
    observation = Observation()
    counts = [
        count_if(col("status") == status).alias(status)
        for status in uploads.LINE_STATUSES
    ]
    validated_lines = uploads.validate_dataset_lines(lines, aliases, dataset).observe(
        observation, *counts
    )
    rows = materialize(
        uploads.cast_accepted_lines(validated_lines, dataset), f"loaded-{dataset}"
    )
    result = LoadResult(
        rows,
        dict.fromkeys(uploads.LINE_STATUSES, 0) | get_observed_metrics(observation),
    )
    log.info(
        "loaded %s, leaving out %d lines: %s", dataset, result.left_out, result.lines
    )
    return result


def validate_uploads(
    lines: DataFrame, aliases: DataFrame, quarantine_path: PathLike
) -> DataFrame:
    """Return validation results per file, and write rejected lines to a new table at ``quarantine_path``."""
    layouts = LookupTable(uploads.resolve_file_layouts(lines, aliases), "file_id")
    validated_lines = uploads.validate_lines(lines, layouts)
    line_counts = quarantine_rejected_lines(
        validated_lines,
        uploads.is_rejected(),
        ["file_id"],
        ["line_no", "line_id", "line"],
        quarantine_path,
    )
    return uploads.validate_files(layouts.table, line_counts)


def enrich_uploads(
    lines: DataFrame, aliases: DataFrame, path: PathLike
) -> PublishResult:
    """Run the main batch job on uploaded files only, from raw lines to the partitioned dataset."""
    load_jobs = [
        partial(load_files, lines, aliases, dataset)
        for dataset in ("incidents", "events", "sessions")
    ]
    inputs = HistoricalInputs(
        *[result.rows for result in side_by_side(lines.sparkSession, load_jobs)]
    )
    return publish_enriched(inputs, path, key=UPLOAD_ID)
