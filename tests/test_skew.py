"""Check that a hot key holding a third of all rows is distributed across multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    input_file_name,
    spark_partition_id,
    upper,
    when,
)

from tests.support import get_data_file_mtimes, collect_sorted_tuples
from threatlens.operators import shaping
from threatlens.sources.partitioned import PartitionedDataset

ROW_COUNT = 120_000


@pytest.fixture
def skewed(spark):
    kind = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 40).cast("string"))
    return spark.range(ROW_COUNT, numPartitions=8).withColumn("kind", kind)


def _largest_partition_fraction(df, partition_col):
    return (
        max(
            row_count
            for _, row_count in collect_sorted_tuples(
                df.select(partition_col.alias("part")).groupBy("part").count()
            )
        )
        / ROW_COUNT
    )


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, skewed, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", 200)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    dataset = PartitionedDataset(spark, tmp_path, skewed.schema, ["kind"])
    dataset.replace(skewed)
    file_counts = Counter(
        name.partition("/")[0] for name in get_data_file_mtimes(tmp_path)
    )
    assert file_counts.pop("kind=hot") > 2 and set(file_counts.values()) == {1}
    assert dataset.read().count() == ROW_COUNT


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    skewed, setting, monkeypatch
):
    setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(shaping, "MAX_BROADCAST_BYTES", 0)
    lookup = shaping.LookupTable(
        skewed.select("kind", upper("kind").alias("name")).distinct(), "kind"
    )
    joined_df = lookup.add_to(skewed, ["name"], spread_by=["id"])
    assert joined_df.filter("name = upper(kind)").count() == ROW_COUNT
    assert _largest_partition_fraction(joined_df, spark_partition_id()) < 0.2


def test_skewed_sort_key_is_ranked_across_multiple_partitions(skewed, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = shaping.rank_rows(skewed, [asc("kind"), asc("id")])
    assert collect_sorted_tuples(
        ranked_df.agg(F.min("rank"), F.max("rank"), count_distinct("rank"))
    ) == [(1, ROW_COUNT, ROW_COUNT)]
    staged_df = ranked_df.sparkSession.read.parquet(*ranked_df.inputFiles())
    assert _largest_partition_fraction(staged_df, input_file_name()) < 0.2
