"""Start streaming jobs that run indefinitely or until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threatlens.sources.locations import PathLike, join_path


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as '3 seconds' the job runs until stopped. Without one, it processes all available
    input and exits, which suits scheduled runs. Either way, a restart resumes from ``checkpoint``.
    """

    checkpoint: PathLike
    interval: str | None = None

    def part(self, name: str) -> Run:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=join_path(self.checkpoint, name))

    def append_parquet(
        self, df: DataFrame, path: PathLike, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a Parquet table. The file sink's metadata log ensures exactly-once output."""
        return self._start(
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", join_path(path))
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for every micro-batch.

        The batch ID is unique across jobs and stays the same when a batch is replayed after a failure.
        """

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{epoch_id:010d}")

        return self._start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", join_path(self.checkpoint))
            .trigger(**trigger)
            .start()
        )
