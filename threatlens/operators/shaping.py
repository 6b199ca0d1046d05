"""Helpers for scalable query plans: single expression evaluation, skew-aware lookup joins and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from threatlens.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SALTS, STREAM_SALTS = 1_000, 32


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, evaluating their expensive expressions only once per row.

    After a plain projection, Catalyst inlines an expression into every filter that it pushes down.
    A single-row generator prevents this, because nothing that reads its output can be pushed below it.
    A generator also starts a new method in the generated code, which matters for wide projections:
    the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(computed)))


class LookupTable:
    """A materialized table with one row per ``key`` and a measured size, for joining to large, skewed inputs."""

    def __init__(self, table: DataFrame, key: str):
        observation = Observation()
        observed = table.observe(
            observation, F.sum(octet_length(to_json(struct("*")))).alias("bytes")
        )
        self.key = key
        self.table = materialize(observed, "lookup")
        self.bytes = get_observed_metrics(observation).get("bytes") or 0

    def add_to(
        self, rows: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Left-join ``columns`` to batch or streaming ``rows``.

        A small lookup is broadcast to avoid a shuffle. A larger one uses a sort-merge join, with
        each hot key salted by ``spread_by`` to distribute its rows across many tasks.
        """
        lookup = self.table.select(self.key, *columns)
        if self.bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(lookup), self.key, "left")
        num_salts = self._salts_per_key(rows)
        salted_rows = rows.withColumn("salt", pmod(F.hash(*spread_by), num_salts))
        salted_lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_rows.join(
            salted_lookup.hint("merge"), [self.key, "salt"], "left"
        ).drop("salt")

    def _salts_per_key(self, rows: DataFrame) -> Column:
        """Return the salt count: many for hot keys, else one. Streams use a fixed count, as hot keys are unknown."""
        if rows.isStreaming:
            return lit(STREAM_SALTS)
        key_hash = xxhash64(self.key)
        ((hot_hashes,),) = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], support=1 / HOT_KEY_SALTS)
            .collect()
        )
        return when(key_hash.isin(hot_hashes), HOT_KEY_SALTS).otherwise(1)


def get_observed_metrics(observation: Observation) -> dict:
    """Return the metrics of a completed action, or an empty dict if Spark skipped the step due to empty input."""
    try:
        return observation.get
    except Py4JJavaError as error:
        # Spark reports a skipped step as a row without a schema, which it then fails to convert.
        if "toPyRow" not in str(error):
            raise
        return {}


def rank_groups(
    groups: DataFrame, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` column to aggregated rows. Use :func:`rank_rows` for unaggregated data."""
    return groups.withColumn(
        "rank", row_number().over(Window.partitionBy(*within).orderBy(*order))
    )


def rank_rows(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global 1-based ``rank`` column without sorting all rows in a single task.

    The sort range-partitions the rows, splitting even long runs of ties on the first column.
    The sorted partitions are materialized to keep their ids stable across task retries. A row's rank
    is then its position within its partition plus the row count of all preceding partitions.
    """
    sorted_rows = rows.orderBy(*order).withColumns(
        {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    sorted_rows = materialize(sorted_rows, "sorted-rows")
    partition_stats = sorted_rows.groupBy("slice").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_rank = F.sum("size").over(Window.orderBy("slice"))
    # Safe to broadcast: one row of two numbers per shuffle partition, regardless of data size.
    offsets = broadcast(
        partition_stats.select("slice", (last_rank - col("last_place")).alias("shift"))
    )
    return sorted_rows.join(offsets, "slice").select(
        *rows.columns, (col("place") + col("shift")).alias("rank")
    )
