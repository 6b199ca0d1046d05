"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source is treated as a token stream: its documents are shuffled with a seed, repeated up to
``max_repeats`` times and split into fixed-size blocks. Each source's candidate slots are scored with
the quotients weight / 1, weight / 3, weight / 5 and so on. The highest-scoring slots are selected and
grouped consecutively into shards, so every shard has integer quotas close to the weights and rounding
errors do not accumulate across shards. A seeded shuffle then assigns blocks to each quota.

The computation uses joins and window functions over document sizes. Neither sources nor blocks are
collected to the driver, and a source of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    when,
)

from threatlens.functions.draws import SEED, uniform_draw
from threatlens.llm.tasks import materialize_for_text_join, stored
from threatlens.operators.shaping import rank_rows

# Reduce the block size until the smallest uncapped target spans this many blocks (about 0.2% rounding error).
BLOCKS_PER_TARGET = 256
ROWS_PER_SLICE = 2**16


@dataclass(frozen=True)
class Mix:
    """Sampling plan for a data mix, at three levels of granularity.

    ``documents``: ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` and ``source`` per input row.
    ``quotas``: the number of ``blocks`` per ``source`` and ``shard``.
    ``excerpts``: spans of ``length`` tokens from ``start`` of ``doc_id``, with their ``shard`` and source ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    excerpts: DataFrame
    block_size: int


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, ordered by code point with nulls last."""
    ranked = rank_rows(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    max_block_size: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = SEED,
) -> Mix:
    """Sample rows of ``doc_id``, ``source`` and ``size`` according to the ``weight`` of each ``source``.

    The total token budget is ``budget`` times the sum of all sizes. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed by weight until no target exceeds its cap.

    Null is a valid source, and sources without a positive weight get no tokens. Null or negative sizes
    are treated as 0. Rows with duplicate or null IDs are counted separately. Quotient ties are broken by
    source sort order. Other columns are ignored, empty input yields an empty mix, and results are deterministic.
    """
    if budget < 0 or min(max_repeats, max_block_size, blocks_per_shard) < 1:
        raise ValueError(
            "the budget can't be negative, and repeats, block size and shard size must be positive"
        )
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    rows = stored(
        sizes.select(
            "doc_id", "source", size, monotonically_increasing_id().alias("row")
        ),
        "sizes",
    )
    # Wrap the source in a struct to get a null-safe join key: null struct fields compare as equal.
    join_key = struct("source").alias("key")
    rows = rows.select("doc_id", join_key, "size", "row")
    sources = (
        rows.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(join_key).agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "limit": max_repeats * col("source_size"),
            }
        )
    )
    sources = _with_targets(stored(sources, "sources"), budget)
    block_size, n_blocks = _compute_block_size_and_count(sources, max_block_size)
    sources = _with_candidate_block_counts(sources, block_size)
    quotas = stored(_allocate_quotas(sources, n_blocks, blocks_per_shard), "quotas")
    offsets = _with_seeded_offsets(
        rows, col("size"), ["doc_id", "size"], rows.count(), seed
    ).join(sources, "key")
    blocks = _select_blocks(quotas, n_blocks, seed)
    excerpts = _split_into_blocks(offsets, block_size, max_repeats).join(
        blocks.hint("merge"), ["key", "block"]
    )
    sampled_counts = excerpts.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = (
        rows.join(sources, "key").join(sampled_counts, "row", "left").fillna(0, "taken")
    )
    return Mix(
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "key.source"
        ),
        quotas.select("shard", "key.source", "blocks"),
        excerpts.select("shard", "key.source", "doc_id", "epoch", "start", "length"),
        block_size,
    )


def repeat_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row as many times as the mix samples it, preserving all columns.

    A document truncated by its source's last block is rounded to a whole number of copies. Rows with
    duplicate or null IDs get the rounded mean of their repeat counts.
    """
    n_copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    copies = materialize_for_text_join(
        mix.documents.groupBy("doc_id")
        .agg(n_copies.alias("times"))
        .filter("times > 0"),
        "copies",
    )
    rows = documents.select(struct("*").alias("row")).join(
        copies, col("row.doc_id").eqNullSafe(col("doc_id"))
    )
    return rows.select(inline(array_repeat("row", "times")))


def _with_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add each source's token ``target``, increasing tokens per unit weight until no more sources reach their cap."""
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= col("limit")
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("limit")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * scale, col("limit").cast("double"))
            )
        scale = max(
            scale, (budget * total_tokens - capped_tokens) / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def _compute_block_size_and_count(
    sources: DataFrame, max_block_size: int
) -> tuple[int, int]:
    """Return the block size and total block count, including the final partial block of each capped source."""
    is_uncapped = col("target") < col("limit")
    min_target, uncapped_tokens = (
        sources.filter(is_uncapped & (col("target") > 0))
        .agg(F.min("target"), F.sum("target"))
        .first()
    )
    block_size = (
        min(max(int(min_target / BLOCKS_PER_TARGET), 1), max_block_size)
        if min_target
        else max_block_size
    )
    capped_blocks = (
        sources.filter(~is_uncapped)
        .agg(F.sum(ceil(col("limit") / block_size)))
        .first()[0]
    )
    return block_size, (capped_blocks or 0) + (
        2 * round(uncapped_tokens or 0) + block_size
    ) // (2 * block_size)


def _with_candidate_block_counts(sources: DataFrame, block_size: int) -> DataFrame:
    """Add ``offered``, an upper bound on the number of blocks each source can be allocated.

    All slots are allocated before the lowest-weight source exceeds its target by a full block, and any
    other source's excess is bounded in proportion to its weight. The number of candidate blocks
    therefore scales with the size of the mix, regardless of how large a source is.
    """
    min_weight = sources.filter("target > 0").agg(F.min("weight")).first()[0] or 1.0
    upper_bound = col("target") / block_size + col("weight") / min_weight + 1
    n_candidates = ceil(least(upper_bound, col("limit") / block_size))
    return sources.withColumn(
        "offered", when(col("target") > 0, n_candidates).otherwise(0)
    )


def _allocate_quotas(
    sources: DataFrame, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Return each source's block count per shard (``blocks``) and its total over preceding shards (``before``)."""
    n_candidates = col("offered")
    pages = sources.filter(n_candidates > 0).select(
        "key",
        "weight",
        n_candidates,
        explode(sequence(lit(0), n_candidates - 1, lit(BLOCKS_PER_TARGET))).alias(
            "page"
        ),
    )
    slot = explode(
        sequence("page", least(col("page") + BLOCKS_PER_TARGET, n_candidates) - 1)
    )
    candidates = pages.repartition("key", "page").select(
        "key", "weight", slot.alias("seat")
    )
    quotient = col("weight") / (2 * col("seat") + 1)
    selected = rank_rows(
        candidates, [quotient.desc(), asc_nulls_last("key.source")]
    ).filter(col("rank") <= n_blocks)
    shard = expr(f"(rank - 1) div {blocks_per_shard}").alias("shard")
    return selected.groupBy("key", shard).agg(
        count("*").alias("blocks"), F.min("seat").alias("before")
    )


def _select_blocks(quotas: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Shuffle each source's allocated blocks and assign them to consecutive shards according to its quotas."""
    slot = explode(sequence("before", col("before") + col("blocks") - 1))
    slots = quotas.select("key", "shard", slot.alias("offset"))
    shuffled = _with_seeded_offsets(
        slots.select("key", col("offset").alias("block")),
        lit(1),
        ["block"],
        n_blocks,
        seed,
    )
    # Force a sort-merge join: Spark would estimate the exploded slots at the size of the quotas and broadcast them.
    return shuffled.join(slots.hint("merge"), ["key", "offset"]).select(
        "key", "block", "shard"
    )


def _with_seeded_offsets(
    df: DataFrame, size: Column, id_cols: Sequence[str], n_rows: int, seed: int
) -> DataFrame:
    """Add ``offset``, the cumulative size of the preceding rows in a seeded shuffle of each source.

    The prefix sum is computed within slices and then across them. The slice count does not affect the result.
    """
    n_slices = max(n_rows // ROWS_PER_SLICE, 2**10)
    sort_key = uniform_draw(id_cols, "mix", seed)
    sliced = df.withColumn("slice", floor(sort_key * n_slices))
    slice_offset = F.sum("total").over(
        Window.partitionBy("key").orderBy("slice")
    ) - col("total")
    slices = (
        sliced.groupBy("key", "slice")
        .agg(F.sum(size).alias("total"))
        .withColumn("earlier", slice_offset)
    )
    window = (
        Window.partitionBy("key", "slice")
        .orderBy(sort_key, *id_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = sliced.withColumn("within", F.sum(size).over(window) - size)
    offset = (col("earlier") + col("within")).alias("offset")
    return local_offsets.join(slices.hint("merge"), ["key", "slice"]).select(
        *df.columns, offset
    )


def _split_into_blocks(
    documents: DataFrame, block_size: int, max_repeats: int
) -> DataFrame:
    """Split documents at block boundaries, returning one token span per overlapping candidate block."""
    epochs = documents.filter("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(max_repeats - 1)))
    )
    epochs = epochs.withColumn("at", col("epoch") * col("source_size") + col("offset"))
    epochs = epochs.filter(col("at") < col("offered") * block_size)
    blocks = expr(
        f"sequence(at div {block_size}, least((at + size - 1) div {block_size}, offered - 1))"
    )
    start = greatest(col("block") * block_size - col("at"), lit(0))
    end = least((col("block") + 1) * block_size - col("at"), col("size"))
    return epochs.withColumn("block", explode(blocks)).withColumns(
        {"start": start, "length": end - start}
    )
