"""Backfill a streaming job's state by replaying a historical table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from threatlens.sources.locations import (
    ALL_FILES_OPTIONS,
    Location,
    PathLike,
    join_path,
)
from threatlens.streaming.runtime import Run

DEFAULT_NUM_BATCHES = 3

StartJob = Callable[[DataFrame, Run], StreamingQuery | Sequence[StreamingQuery]]


def split_key_ranges(df: DataFrame, key: str, num_ranges: int) -> list[Column]:
    """Return predicates that split the IDs in ``key`` into consecutive, equal-width ranges."""
    ((min_key, max_key),) = df.agg(
        zeroifnull(F.min(key)), zeroifnull(F.max(key))
    ).collect()
    step = (max_key - min_key) // num_ranges + 1
    return [
        col(key).between(start, min(start + step - 1, max_key))
        for start in range(min_key, max_key + 1, step)
    ]


def replay_in_batches(
    df: DataFrame,
    staging_dir: Location,
    input_dir: Location,
    key: str | None,
    deliveries: int,
    text: str | None = None,
) -> Iterator[None]:
    """Replay ``df`` into ``input_dir`` in batches, ordered by ``key`` if given, yielding after each batch.

    Batches are written as Parquet or, if ``text`` is given, as text files containing only that column.
    """
    if key is None:
        batch_index = pmod(F.hash(*df.columns), deliveries)
    else:
        batch_index = coalesce(
            *[
                when(in_range, i)
                for i, in_range in enumerate(split_key_ranges(df, key, deliveries))
            ]
        )
    columns, file_format = ([text], "text") if text else (df.columns, "parquet")
    df.select(*columns, batch_index.alias("delivery")).write.save(
        staging_dir.path, file_format, partitionBy="delivery"
    )
    batch_dirs = [
        batch_dir
        for i in range(deliveries)
        if (batch_dir := staging_dir / f"delivery={i}").exists()
    ]
    if not batch_dirs:
        # Emit one empty batch so the job still publishes an empty result.
        batch_dirs = [staging_dir / "nothing"]
        df.select(*columns).write.save(batch_dirs[0].path, file_format)
    for i, batch_dir in enumerate(batch_dirs):
        batch_dir.rename_to(input_dir / f"{i:05d}")
        yield


def backfill(
    df: DataFrame,
    start_job: StartJob,
    job_dir: PathLike,
    key: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` through a streaming job in batches, running the job to completion for each.

    ``job_dir`` holds the job's input directory and checkpoint, so the job can later resume with new files.
    """
    root = Location(df.sparkSession, job_dir)
    input_dir = (root / "inbox").make_folder()
    input_stream = (
        df.sparkSession.readStream.schema(df.schema)
        .options(**ALL_FILES_OPTIONS)
        .parquet(input_dir.path)
    )
    for _ in replay_in_batches(df, root / "waiting", input_dir, key, deliveries):
        queries = start_job(input_stream, Run(join_path(job_dir, "checkpoint")))
        for query in [queries] if isinstance(queries, StreamingQuery) else queries:
            query.awaitTermination()
