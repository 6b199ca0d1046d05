"""Near-duplicate detection using an exact Jaccard join on word n-grams, with rare-first prefix filtering.

Each document is represented by its set of ``width``-word shingles, with A-Z lowercased. A shorter
document is a single shingle; one with no words or null text has an empty set and matches nothing.
Two documents are linked when ``100 * intersection >= percent * union``.

1. Deduplicate documents with identical sets, keeping the smallest id.
2. Sort each set's shingles by ascending frequency. Linked sets must have overlapping prefixes.
3. Cluster sets with overlapping prefixes, and join prefixes to clusters rather than to each
   other, so a shingle in a million prefixes produces about a million rows.
4. Split each pair of overlapping clusters into tiles of bounded size. Every pair of sets falls in exactly
   one tile, where it goes through the length, positional and suffix filters and is verified once.

Rows with a null ``doc_id`` are skipped, and rows that share an id count as one document with the
maximum of their texts. Texts are never truncated. Other columns are ignored, and empty input
produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from threatlens.llm.arrays import flatten_list_column
from threatlens.llm.components import connected_components
from threatlens.llm.prefix_filter import TokenSets
from threatlens.llm.shingles import build_shingle_sets
from threatlens.llm.tasks import (
    Columns,
    materialize_for_text_join,
    map_groups,
    deduplicate_by_key,
    deduplicate_texts_by_id,
    stored,
)

# Approximate weight of one side of a tile, in tokens, and the fixed overhead added to each set's token count.
BLOCK_WEIGHT, SET_WEIGHT = 2**19, 2**10


def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the document's connected component. ``n_links``
    is the number of other documents directly linked to it, including exact duplicates.

    Counting links takes one comparison per candidate pair. If ``count_links`` is false, the column is
    omitted and sets linked to their cluster leader aren't compared with each other.
    The components are the same, and a large group of near duplicates takes only linear time.
    """
    members, distinct_sets, token_sets = _build_distinct_sets(documents, width, percent)
    clusters = _assign_cluster_leaders(token_sets, percent)
    if not count_links:
        clusters = _mark_linked_to_leader(clusters, token_sets, percent)
    schema = "doc_id long, smallest_id long, n_links long"
    local_components = stored(
        map_groups(
            _group_into_tiles(clusters, token_sets),
            partial(_tile_components, percent),
            schema,
        ),
        "links",
    )
    edges = local_components.select("doc_id", "smallest_id").union(
        clusters.filter("settled").select("doc_id", "leader")
    )
    components = connected_components(edges.toDF("node", "other")).toDF(
        "doc_id", "component"
    )
    link_counts = local_components.groupBy("doc_id").agg(
        F.sum("n_links").alias("n_links")
    )
    set_results = (
        distinct_sets.join(components, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "fingerprint",
            coalesce("component", "doc_id").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    result = members.join(set_results, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def find_similar_pairs(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, a smaller ``other_id`` and their ``similarity`` for every link between distinct sets.

    Each set is identified by its smallest id. Intended for inspecting links; the output can be
    quadratic in the size of a group of near duplicates.
    """
    _, _, token_sets = _build_distinct_sets(documents, width, percent)
    tiles = _group_into_tiles(_assign_cluster_leaders(token_sets, percent), token_sets)
    return map_groups(
        tiles,
        partial(_tile_pairs, percent),
        "doc_id long, other_id long, similarity double",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for each component's smallest id, plus rows with a null id, preserving all columns."""
    documents = deduplicate_by_key(documents)
    components = jaccard_join(documents, width, percent, count_links=False)
    duplicate_ids = materialize_for_text_join(
        components.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _prefix_token_count(percent: int) -> Column:
    """Return the number of tokens in a set's prefix. A set with no prefix tokens can't be linked."""
    return size("tokens") - expr(f"int(({percent} * n_shingles + 99) div 100)") + 1


def _build_distinct_sets(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, one row per distinct set, and the tokens of the sets that may have a match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    shingles = build_shingle_sets(deduplicate_texts_by_id(documents), width)
    return (
        shingles.members,
        shingles.classes,
        stored(shingles.shared.filter(_prefix_token_count(percent) > 0), "ranked-sets"),
    )


def _assign_cluster_leaders(token_sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``doc_id`` with its shared ``prefix`` tokens and a ``leader`` among the sets with overlapping prefixes.

    The leader has the smallest id hash, so nearly all sets containing a common token choose the same one.
    """
    prefix = F.slice("tokens", 1, _prefix_token_count(percent))
    prefixes = token_sets.select("doc_id", "n_shingles", explode(prefix).alias("token"))
    token_leaders = prefixes.groupBy("token").agg(
        min_by("doc_id", xxhash64("doc_id")).alias("leader"),
        count("*").alias("holders"),
    )
    shared_tokens = prefixes.join(
        stored(token_leaders.filter("holders > 1").drop("holders"), "prefix-tokens"),
        "token",
    )
    clusters = shared_tokens.groupBy("doc_id", "n_shingles").agg(
        min_by("leader", xxhash64("leader")).alias("leader"),
        collect_list("token").alias("prefix"),
    )
    return stored(clusters.withColumn("settled", lit(False)), "families")


def _mark_linked_to_leader(
    clusters: DataFrame, token_sets: DataFrame, percent: int
) -> DataFrame:
    """Flag sets linked to their leader as ``settled``: they share a component, so needn't be compared pairwise."""
    leaders = token_sets.select("doc_id", "n_shingles", "tokens").toDF(
        "leader", "leader_shingles", "leader_tokens"
    )
    overlap = size(array_intersect("tokens", "leader_tokens")).cast("long")
    is_linked = (100 + percent) * overlap >= percent * (
        col("n_shingles") + col("leader_shingles")
    )
    flagged = (
        clusters.join(token_sets.drop("n_shingles"), "doc_id")
        .join(leaders, "leader")
        .withColumn("settled", is_linked)
    )
    return stored(flagged.select(*clusters.columns), "settled-families")


def _group_into_tiles(clusters: DataFrame, token_sets: DataFrame) -> GroupedData:
    """Group sets into tiles of bounded size, so that two sets sharing a prefix token are paired exactly once.

    Each set is replicated to every cluster containing one of its prefix tokens, including its own. The sets sent from
    one cluster (``home``) to another (``host``) are split into blocks, each paired with all blocks sent the other way.
    """
    cluster_key = struct("leader", "settled").alias("home")
    prefix_tokens = clusters.select(
        "doc_id", "n_shingles", cluster_key, explode("prefix").alias("token")
    )
    token_clusters = stored(
        prefix_tokens.select("token", col("home").alias("host")).distinct(),
        "prefix-families",
    )
    already_connected = col("home.settled") & (col("home") == col("host"))
    assignments = stored(
        prefix_tokens.join(token_clusters, "token")
        .filter(~already_connected)
        .drop("token")
        .distinct(),
        "visits",
    )
    weight = F.sum(col("n_shingles") + SET_WEIGHT)
    n_blocks = least(ceil(weight / BLOCK_WEIGHT), count("*")).cast("int")
    block_counts = assignments.groupBy("home", "host").agg(n_blocks.alias("blocks"))
    cluster_pairs = stored(
        block_counts.join(
            block_counts.toDF("host", "home", "host_blocks"), ["home", "host"]
        ),
        "tile-sides",
    )
    replicated_sets = (
        assignments.drop("n_shingles")
        .join(cluster_pairs, ["home", "host"])
        .join(token_sets, "doc_id")
        .withColumn("host_block", explode(sequence(lit(0), col("host_blocks") - 1)))
    )
    block_index = pmod(xxhash64(lit("block"), "doc_id"), col("blocks")).cast("int")
    block_key = struct(col("home").alias("family"), block_index.alias("block"))
    other_block_key = struct(
        col("host").alias("family"), col("host_block").alias("block")
    )
    tile_key = struct(
        least(block_key, other_block_key).alias("low"),
        greatest(block_key, other_block_key).alias("high"),
    )
    tiled_sets = replicated_sets.select(
        tile_key.alias("tile"),
        (block_key <= other_block_key).alias("low"),
        (block_key >= other_block_key).alias("high"),
        *token_sets.columns,
    )
    return tiled_sets.groupBy("tile")


def _find_tile_edges(
    percent: int, tile: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Probe the low block with the sets of the high block. A block paired with itself acts as both."""
    token_sets = TokenSets(
        *flatten_list_column(tile["tokens"]), tile["n_shingles"].to_numpy(), percent
    )
    return token_sets.similar(
        np.flatnonzero(tile["high"].to_numpy()), np.flatnonzero(tile["low"].to_numpy())
    )


def _tile_components(percent: int, tile: pa.Table) -> Columns:
    """Compute a tile's connected components and link counts, returning at most one row per set."""
    tile = tile.sort_by("high")
    doc_ids = tile["doc_id"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    component_ids = doc_ids.copy()
    n_links = np.zeros(len(tile), np.int64)
    for probe, matches, _ in _find_tile_edges(percent, tile):
        n_links[probe] += doc_counts[matches].sum()
        n_links[matches] += doc_counts[probe]
        ids_to_merge = np.unique(component_ids[np.append(matches, probe)])
        component_ids[np.isin(component_ids, ids_to_merge[1:])] = ids_to_merge[0]
    is_linked = n_links > 0
    return {
        "doc_id": doc_ids[is_linked],
        "smallest_id": component_ids[is_linked],
        "n_links": n_links[is_linked],
    }


def _tile_pairs(percent: int, tile: pa.Table) -> Columns:
    tile = tile.sort_by("high")
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    pairs = {"doc_id": [], "other_id": [], "similarity": []}
    for probe, matches, overlap in _find_tile_edges(percent, tile):
        pairs["doc_id"] += np.maximum(doc_ids[matches], doc_ids[probe]).tolist()
        pairs["other_id"] += np.minimum(doc_ids[matches], doc_ids[probe]).tolist()
        pairs["similarity"] += (
            overlap / (sizes[matches] + sizes[probe] - overlap)
        ).tolist()
    return pairs
