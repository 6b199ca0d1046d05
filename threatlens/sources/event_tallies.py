"""Incremental aggregates for updating the event profile without rescanning historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, try_divide, zeroifnull

from threatlens.operators.enrich import EVENT_GROUP_KEYS
from threatlens.sources.locations import PathLike, join_path
from threatlens.sources.segments import SegmentedTable
from threatlens.sources.snapshots import Snapshot

_ADDRESS_KEY = [*EVENT_GROUP_KEYS, "source_ip"]
_SUM_COLUMNS = ("event_count", "severity_sum", "severities", "event_exfiltrations")


class EventAggregates:
    """Running sums and counts per attack type and year, plus a table of each group's distinct source IPs."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.totals = Snapshot(spark, join_path(path, "totals"))
        self.addresses = SegmentedTable(spark, join_path(path, "addresses"))

    def add(self, clean_events: DataFrame, batch_id: str) -> None:
        """Merge the events into the aggregates, unless ``batch_id`` is the last committed batch.

        Source IPs are deduplicated, so retrying their write after a failure is idempotent. Totals are committed last.
        """
        if self.totals.includes(batch_id):
            return
        new_ips = (
            clean_events.select(*_ADDRESS_KEY).dropna(subset="source_ip").distinct()
        )
        if self.addresses.folder.names():
            # Spark broadcasts the batch if it is small enough, which avoids shuffling the stored IPs.
            new_ips = new_ips.join(
                self.addresses.read().join(new_ips, _ADDRESS_KEY, "left_semi"),
                _ADDRESS_KEY,
                "left_anti",
            )
        self.addresses.append(new_ips)
        score = col("severity_score")
        exfiltrated = col("data_exfiltrated").cast("int")
        agg_exprs = [count("event_id"), F.sum(score), count(score), F.sum(exfiltrated)]
        partial_aggs = (
            clean_events.groupBy(*EVENT_GROUP_KEYS)
            .agg(*agg_exprs)
            .toDF(*EVENT_GROUP_KEYS, *_SUM_COLUMNS)
        )
        if (previous_totals := self.totals.read()) is not None:
            partial_aggs = partial_aggs.union(
                previous_totals.select(*partial_aggs.columns)
            )
        partial_aggs = partial_aggs.unionByName(
            self.addresses.read().groupBy(*EVENT_GROUP_KEYS).count(),
            allowMissingColumns=True,
        )
        sum_exprs = [
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            zeroifnull(F.sum("count")).alias("event_unique_ips"),
        ]
        self.totals.publish(
            partial_aggs.groupBy(*EVENT_GROUP_KEYS).agg(*sum_exprs), batch_id
        )

    def profile_of(self, clean_events: DataFrame) -> DataFrame:
        """Return the cumulative event profile for the (attack type, year) groups in ``clean_events``."""
        # Safe to broadcast: at most one row per known attack type and four-digit year.
        groups = broadcast(clean_events.select(*EVENT_GROUP_KEYS).distinct())
        avg_severity = try_divide("severity_sum", "severities").alias(
            "event_avg_severity"
        )
        affected_totals = self.totals.read().join(
            groups, list(EVENT_GROUP_KEYS), "left_semi"
        )
        return affected_totals.select(
            *EVENT_GROUP_KEYS,
            "event_count",
            avg_severity,
            "event_exfiltrations",
            "event_unique_ips",
        )
