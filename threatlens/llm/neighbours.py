"""Approximate nearest neighbour search by inner product, using random projection forests.

Vectors are hash-partitioned by ID into shards of bounded size, so clusters of identical vectors cannot
cause skew. Each shard has its own :class:`~threatlens.llm.forest.RandomProjectionForest`, calibrated
against brute-force search to determine how many leaves to probe. Queries run against every shard in
blocks, and the per-shard results are scored exactly and merged.

Vectors that are null, empty, all zero or contain a null or non-finite component are dropped, as are
rows with a null ID. Only vectors of the same dimension are compared. Other columns are ignored, and
the result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from threatlens.functions.draws import SEED
from threatlens.llm.arrays import flatten_list_column
from threatlens.llm.forest import RandomProjectionForest
from threatlens.llm.tasks import (
    Columns,
    arrow_schema,
    map_groups,
    deduplicate_by_key,
    ship_code,
    stored,
)

FORESTS_PER_FILE = 4

_RESULTS_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    n_trees: int = 16,
    leaf_size: int = 128,
    numbers_per_shard: int = 2**20,
    seed: int = SEED,
) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` as a materialized table with one ``forest`` per ``dimension`` and ``shard``.

    ``recall`` is the target fraction of the true ``k`` nearest neighbours to retrieve; at 1, searches probe
    every leaf and are exact. Rows are deduplicated by ID, keeping the greatest vector.
    """
    partitioned = _partition_vectors(
        vectors, "shard", count("*") * col("dimension") / numbers_per_shard
    )
    build = partial(_build_shard_forest, k, recall, n_trees, leaf_size, seed)
    forests = map_groups(
        partitioned.groupBy("dimension", "shard"),
        build,
        "dimension int, shard long, forest binary",
    )
    return stored(forests, "forests", FORESTS_PER_FILE)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    queries_per_block: int = 1024,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for each ``vec_id`` and ``embedding`` in ``queries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision. Ties are broken by ascending ``vec_id``.
    """
    ship_code(index.sparkSession)
    valid_queries = stored(
        _partition_vectors(queries, "block", count("*") / queries_per_block), "queries"
    )
    group_keys = ["dimension", "shard", "block"]
    blocks = valid_queries.groupBy("dimension").agg(F.max("block").alias("last_block"))
    shards = index.groupBy("dimension").agg(F.max("shard").alias("last_shard"))
    grid = stored(blocks.join(shards, "dimension"), "search-grid")
    forests = index.join(grid, "dimension").withColumn(
        "block", explode(sequence(lit(0), "last_block"))
    )
    shard_queries = valid_queries.join(grid, "dimension").withColumn(
        "shard", explode(sequence(lit(0), "last_shard"))
    )
    cogrouped = (
        forests.select(*group_keys, "forest")
        .groupBy(group_keys)
        .cogroup(shard_queries.groupBy(group_keys))
    )
    search = partial(_search_shard, k, exclude_own_id)
    schema = arrow_schema(_RESULTS_SCHEMA)
    results = cogrouped.applyInArrow(
        lambda shard, block: pa.Table.from_pydict(search(shard, block), schema),
        _RESULTS_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approx``, or 1.0 if ``exact`` is empty."""
    joined = exact.join(
        approx.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[
        0
    ]


def _partition_vectors(
    vectors: DataFrame, partition_col: str, n_partitions: Column
) -> DataFrame:
    """Hash-partition valid, deduplicated vectors.

    Returns ``dimension``, ``vec_id``, ``embedding`` and the partition ID in ``partition_col``.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vectors = rows.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    dimension = size("embedding").alias("dimension")
    partition_counts = (
        valid_vectors.select(dimension)
        .groupBy("dimension")
        .agg(ceil(n_partitions).alias("parts"))
    )
    deduplicated = deduplicate_by_key(valid_vectors, "vec_id", "embedding").select(
        dimension, "*"
    )
    joined = deduplicated.join(stored(partition_counts, "vector-counts"), "dimension")
    return joined.withColumn(
        partition_col, pmod(xxhash64("vec_id"), col("parts"))
    ).drop("parts")


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        flatten_list_column(rows["embedding"])[0]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _build_shard_forest(
    k: int, recall: float, n_trees: int, leaf_size: int, seed: int, rows: pa.Table
) -> Columns:
    rows = rows.sort_by("vec_id")
    forest = RandomProjectionForest.grow(
        rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), n_trees, leaf_size, seed
    )
    serialized = (forest.calibrated(k, recall) if recall < 1 else forest).to_bytes()
    return {
        "dimension": rows["dimension"][:1],
        "shard": rows["shard"][:1],
        "forest": [serialized],
    }


def _search_shard(
    k: int, exclude_own_id: bool, shard: pa.Table, block: pa.Table
) -> Columns:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(block):
        forest = RandomProjectionForest.from_bytes(shard["forest"][0].as_py())
        for query_id, query in zip(
            block["vec_id"].to_pylist(), _to_embedding_matrix(block), strict=True
        ):
            ids, scores = forest.nearest(query, k, query_id if exclude_own_id else None)
            results["query_id"] += [query_id] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
    return results
