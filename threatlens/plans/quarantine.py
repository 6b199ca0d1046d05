"""Quarantine unparseable lines for later inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, when

from threatlens.sources.locations import PathLike
from threatlens.sources.workspace import materialize, write_and_read_back

# A faulty sensor may send one line billions of times, so duplicates are re-expanded in pages to bound array size.
COPIES_PER_PAGE = 2**16


def quarantine_rejected_lines(
    lines: DataFrame,
    is_rejected: Column,
    source_columns: Sequence[str],
    detail_columns: Sequence[str],
    quarantine_path: PathLike,
) -> DataFrame:
    """Write rejected lines to a new table, and return rows of ``source_columns``, ``status`` and a line ``count``.

    The quarantine table holds ``source_columns``, ``detail_columns`` and the status as ``reason``. Lines are
    parsed once: both outputs come from a materialized aggregate that keeps only counts for non-rejected lines.
    """
    rejected_details = when(is_rejected, struct(*detail_columns)).alias("evidence")
    line_counts = materialize(
        lines.groupBy(*source_columns, "status", rejected_details).count(),
        "line-ledger",
    )
    rejected_counts = line_counts.filter(col("evidence").isNotNull())
    pages = rejected_counts.withColumn(
        "left", explode(sequence("count", lit(1), lit(-COPIES_PER_PAGE)))
    )
    rejected_lines = pages.withColumn(
        "copy", explode(sequence(lit(1), least("left", lit(COPIES_PER_PAGE))))
    )
    write_and_read_back(
        rejected_lines.select(
            *source_columns, "evidence.*", col("status").alias("reason")
        ),
        quarantine_path,
    )
    return line_counts.drop("evidence")
