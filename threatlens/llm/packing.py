"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from threatlens.llm.tasks import Columns, map_groups, stored

# Training cost in tokens for each allowed sequence length: a fixed overhead, a linear term and a
# quadratic attention term. A length of 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (256, 512, 1024, 2048, 4096, 8192)
}

_ID_BYTES = 4
_PLACEMENTS_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, copy long, start long, n_tokens long"


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_group: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to sequences whose allowed lengths are the keys of ``costs``.

    Returns one row per piece: ``n_tokens`` tokens from ``start`` of the document, placed at ``offset`` in
    sequence ``sequence_id`` of length ``capacity``. Only documents exceeding the maximum sequence length are
    split, and no tokens are dropped. Pieces are hash-partitioned into groups of about ``pieces_per_group``,
    each a representative sample of lengths, and the groups are packed in parallel by :func:`pack_best_fit`.

    Duplicate rows are packed separately and distinguished by a 0-based ``copy`` index. Null IDs are packed
    normally; rows with a null or non-positive token count are skipped. Ties are broken by ascending ID, so
    results are deterministic. Other columns are ignored, and empty input yields an empty result.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a permitted length, and lengths and costs must be positive"
        )
    max_len = max(costs)
    counts = lengths.groupBy(
        col("doc_id").cast("long"), col("n_tokens").cast("long")
    ).count()
    counts = stored(
        counts.toDF("doc_id", "total", "copies").filter("total > 0"), "token-counts"
    )
    n_pieces = (
        counts.agg(F.sum(col("copies") * ceil(col("total") / max_len))).first()[0] or 0
    )
    pieces = (
        counts.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .withColumn("start", explode(sequence(lit(0), col("total") - 1, lit(max_len))))
        .select(
            "doc_id",
            "copy",
            "start",
            least(col("total") - col("start"), lit(max_len)).alias("n_tokens"),
        )
    )
    group_id = pmod(
        xxhash64(lit(seed), *pieces.columns), lit(n_pieces // pieces_per_group + 1)
    )
    groups = pieces.withColumn("group", group_id).groupBy("group")
    return map_groups(groups, partial(_pack_group, dict(costs)), _PLACEMENTS_SCHEMA)


def fill_sequences(
    tokens: DataFrame, pad_id: int, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Build padded training sequences from the output of :func:`~threatlens.llm.token_files.read_token_files`.

    Returns one row per ``sequence_id``. ``ids`` holds little-endian uint32 token IDs, padded to ``capacity``
    with ``pad_id``. ``pieces`` lists each piece's ``offset``, ``doc_id``, ``start`` and ``n_tokens`` in order,
    for building the attention mask.

    Documents are keyed by their position in the token files, so those with duplicate IDs keep their own tokens.
    Long documents are split before the shuffle. Other columns are ignored, and empty input yields an empty result.
    """
    tokens = tokens.select(col("start").alias("place"), "doc_id", "n_tokens", "ids")
    max_len = max(costs)
    plan = pack_sequences(
        tokens.select(col("place").alias("doc_id"), "n_tokens"), costs
    )

    def extract_piece(start: Column) -> Column:
        ids = substring("ids", (start * _ID_BYTES + 1).cast("int"), max_len * _ID_BYTES)
        return struct(start.alias("start"), ids.alias("ids"))

    starts = sequence(lit(0), col("n_tokens") - 1, lit(max_len))
    pieces = tokens.filter("n_tokens > 0").select(
        "place", "doc_id", inline(transform(starts, extract_piece))
    )
    # Force a sort-merge join: Spark would estimate the tokens at the size of their file manifest and broadcast them.
    joined = plan.withColumnRenamed("doc_id", "place").join(
        pieces.hint("merge"), ["place", "start"]
    )
    packed_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padded = rpad(
        packed_ids,
        (col("capacity") * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return joined.groupBy("sequence_id", "capacity").agg(
        padded.alias("ids"),
        sort_array(collect_list(struct("offset", "doc_id", "start", "n_tokens"))).alias(
            "pieces"
        ),
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's bin and offset, and each bin's capacity, given ``lengths`` in descending order.

    Each piece is assigned to the open bin, of any size, with the least free space that still fits it. If none
    fits, a new bin is opened at the size with the lowest cost per token, counting only the remaining tokens.
    Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    open_bins, loads, bins, offsets = [], [], [], []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bins,
        offsets,
        [
            min((cost, size) for size, cost in costs.items() if size >= load)[1]
            for load in loads
        ],
    )


def _pack_group(costs: Mapping[int, float], pieces: pa.Table) -> Columns:
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            *[(key, "ascending") for key in ("doc_id", "copy", "start")],
        ]
    )
    bins, offsets, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return {
        "sequence_id": pieces["group"].to_numpy() << 32 | bins,
        "capacity": capacities[bins],
        "offset": offsets,
        **{name: pieces[name] for name in ("doc_id", "copy", "start", "n_tokens")},
    }
