"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from threatlens.llm.tasks import stored

# Target partition size. The graph shrinks quickly, and task overhead dominates with fewer edges than this.
EDGES_PER_TASK = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``node``-``other`` edge list with its ``component``, the smallest reachable node.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops the
    resulting self-loops. Iterations alternate between ordering nodes by id and by a freshly salted hash.
    Id order collapses a star centred on its smallest id in one step, while hash order shortens any path
    by a constant fraction, so the number of iterations is logarithmic.
    """
    label_mappings = []
    while True:
        label_mappings.append(_select_min_neighbours(edges, len(label_mappings)))
        for _ in ("one end", "the other end"):
            edges = (
                edges.join(label_mappings[-1], "node")
                .select("other", "name")
                .toDF("node", "other")
            )
        canonical_edges = edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges = stored(canonical_edges.filter("node != other").distinct(), "edges")
        if not (edge_count := edges.count()):
            break
        edges = edges.coalesce(math.ceil(edge_count / EDGES_PER_TASK))
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.select(
            col("node").alias("name"), col("name").alias("last")
        )
        labels = mapping.join(final_labels, "name", "left").select(
            "node", coalesce("last", "name").alias("name")
        )
    labels = stored(labels, "component-names")
    component_ids = labels.groupBy("name").agg(F.min("node").alias("component"))
    return labels.join(stored(component_ids, "components"), "name").select(
        "node", "component"
    )


def _select_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(col_name):
        return xxhash64(col_name, lit(iteration)) if iteration % 2 else col(col_name)

    min_endpoint = when(sort_key("node") < sort_key("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        min_endpoint.alias("name"), explode(array("node", "other")).alias("node")
    )
    return stored(
        candidates.groupBy("node").agg(min_by("name", sort_key("name")).alias("name")),
        "renaming",
    )
