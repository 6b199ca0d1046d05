"""Deterministic sampling and train/test splits, independent of input order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from threatlens.functions.draws import SEED, uniform_draw

# Sample sizes for the quick enrichment run.
EVENT_SAMPLE_FRACTION = 0.25
SESSION_SAMPLE_SIZE = 6000

COPIES_PER_BLOCK = 10_000

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2


def sample_fraction(
    rows: DataFrame,
    key: Sequence[str],
    fraction: float = EVENT_SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample each row with probability ``fraction``. Rows with the same ``key`` are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    return rows.filter(uniform_draw(key, "fraction", seed) < fraction)


def sample_bernoulli(
    rows: DataFrame, fraction: float = EVENT_SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample keyless rows with probability ``fraction``, treating duplicates independently.

    Duplicates are counted and each copy is numbered. Numbering is done in blocks so that a heavily
    duplicated row is distributed across many tasks.
    """
    row_counts = rows.select(struct("*").alias("row")).groupBy("row").count()
    blocks = row_counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(COPIES_PER_BLOCK)))
    )
    copy_ids = sequence("first", least("count", col("first") + (COPIES_PER_BLOCK - 1)))
    copies = blocks.repartition("row", "first").withColumn("copy", explode(copy_ids))
    return sample_fraction(copies, ["row", "copy"], fraction, seed).select("row.*")


def sample_exact(
    rows: DataFrame, key: Sequence[str], n: int = SESSION_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows by their unique ``key``, or all rows if there are fewer.

    The sample is the ``n`` rows with the lowest random draws. A plain top-n would collect ``n`` rows from
    every task, so rows are pre-filtered by a threshold. It is set twelve standard deviations above
    the required count, so the probability that fewer than ``n`` rows pass is below 1e-30.
    """
    if n < 0:
        raise ValueError(f"a sample can't have {n} rows")
    draw = uniform_draw(key, "exact", seed)
    threshold = rows.agg(
        try_divide(lit(n + 12 * math.sqrt(n) + 150), count("*"))
    ).scalar()
    return rows.filter(draw < threshold).orderBy(draw, *key).limit(n)


def mark_split(
    rows: DataFrame,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' with probability ``test_share``, else 'train'. The split isn't stratified."""
    return rows.withColumn(
        "split",
        when(uniform_draw(key, "split", seed) < test_share, TEST).otherwise(TRAIN),
    )


def split_train_test(
    rows: DataFrame,
    key: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets assigned by :func:`mark_split`."""
    split_df = mark_split(rows, key, test_share, seed)
    return split_df.filter(col("split") == TRAIN).drop("split"), split_df.filter(
        col("split") == TEST
    ).drop("split")
