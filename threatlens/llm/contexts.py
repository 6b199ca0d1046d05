"""Generate candidate pairs for alignment by comparing the context windows of documents that share a seed.

The first ``min_words`` words of a passage meet the identity threshold on their own and lie near a seed in its chain.
Two documents whose contexts share too few q-grams at every seed therefore have no passage along those seeds.
Pairs that share only a line or a repeated-word run slightly shorter than a passage are also pruned: the windows
are wide enough to show either where a passage ends or that it continues for twice ``min_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from threatlens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix,
    run_starts,
)
from threatlens.llm.chaining import PassageRules
from threatlens.llm.tasks import (
    Columns,
    materialize_for_text_join,
    map_batches,
    map_groups,
    stored,
    text_slices,
    prefilter_texts,
)
from threatlens.llm.words import hash_windows, hash_words

SEEDS_PER_TILE_SIDE = 512
CONTEXTS_PER_BATCH = 2048

# Each alignment block holds roughly this many source pages, and the same number of target pages per source.
PAGES_PER_BLOCK_SIDE, WORDS_PER_PAGE = 64, 4096

_CONTEXTS_SCHEMA = (
    "doc_id long, seed long, is_open boolean, follows long, target_parts int, source_parts int, "
    "pages long, context binary"
)
_PAIRS_SCHEMA = (
    "source_id long, targets array<long>, source_pages long, target_pages long"
)


def group_open_seeds_by_document(seeds: DataFrame) -> DataFrame:
    """Return a materialized table of each document's ``seeds`` that are open in a document after their first occurrence.

    A seed is flagged ``is_implied`` if it ``follows`` the same seed in all its documents, which are compared there instead.
    """
    open_seeds_df = (
        seeds.filter("is_open").groupBy("seed").agg(F.max("doc_id").alias("last_id"))
    )
    occurrences_df = seeds.join(
        materialize_for_text_join(open_seeds_df, "open-seeds"), "seed"
    ).filter("doc_id <= last_id")
    seed_stats_df = occurrences_df.groupBy("seed").agg(
        F.ceil(count_if("is_open") / SEEDS_PER_TILE_SIDE)
        .cast("int")
        .alias("target_parts"),
        F.ceil(count_if(expr("doc_id < last_id")) / SEEDS_PER_TILE_SIDE)
        .cast("int")
        .alias("source_parts"),
        expr("min(follows) = max(follows) AND min(follows) != 0").alias("is_implied"),
    )
    grouped_by_doc = occurrences_df.join(
        seed_stats_df.filter("source_parts > 0"), "seed"
    ).groupBy("doc_id")
    seed_struct = struct(
        "start", "length", "seed", "is_open", "follows", *seed_stats_df.columns[1:]
    )
    return stored(
        grouped_by_doc.agg(collect_list(seed_struct).alias("seeds")), "holders"
    )


def candidate_pairs(
    holders: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each ``source_id`` with the later ``targets`` that may share a passage with it along their open seeds.

    Documents that share a seed are compared in bounded-size tiles, each emitting at most one row per source. Two texts
    are compared once per exact run, at its first open seed: a run is either a passage or ends well within that context.
    """
    leading_seeds_df = holders.withColumn(
        "seeds", F.filter("seeds", lambda seed: ~seed["is_implied"])
    ).filter("size(seeds) > 0")
    projected_seeds_df = leading_seeds_df.withColumn(
        "seeds",
        transform("seeds", lambda seed: seed.dropFields("length", "is_implied")),
    )
    texts_with_seeds_df = prefilter_texts(leading_seeds_df, texts).join(
        materialize_for_text_join(projected_seeds_df, "leading-seeds"), "doc_id"
    )
    contexts_df = map_batches(
        texts_with_seeds_df, partial(_extract_contexts, rules), _CONTEXTS_SCHEMA
    )

    target_partition, source_partition = (
        _hash_range_partition(col("doc_id"), count_col)
        for count_col in ("target_parts", "source_parts")
    )
    target_partitions, source_partitions = (
        sequence(lit(0), col(count_col) - 1)
        for count_col in ("target_parts", "source_parts")
    )
    row_tiles = transform(source_partitions, lambda s: array(target_partition, s))
    column_tiles = transform(target_partitions, lambda t: array(t, source_partition))
    assigned_tiles = when(
        col("is_open"), array_union(row_tiles, column_tiles)
    ).otherwise(column_tiles)
    tiles_df = contexts_df.withColumn("tile", explode(assigned_tiles))
    role_columns = {
        "is_target": col("is_open") & (col("tile")[0] == target_partition),
        "is_source": col("tile")[1] == source_partition,
    }
    grouped_by_tile = tiles_df.withColumns(role_columns).groupBy("seed", "tile")
    return stored(
        map_groups(
            grouped_by_tile, partial(_group_targets_by_source, rules), _PAIRS_SCHEMA
        ),
        "pairs",
    )


def partition_pairs_into_blocks(pairs: DataFrame) -> DataFrame:
    """Assign each pair to exactly one bounded-size block and materialize the result.

    A ``block`` has one row per ``doc_id``, listing the ``targets`` that the document is a source for in that block.
    Sources with the same highest target ID form a ``family`` and share blocks, since their other targets tend to overlap.
    """
    source_stats_df = pairs.groupBy("source_id").agg(
        F.max(array_max("targets")).alias("family"),
        F.max("source_pages").alias("source_pages"),
        F.sum("target_pages").alias("target_pages"),
    )
    partition_counts_df = source_stats_df.groupBy("family").agg(
        F.ceil(F.sum("source_pages") / PAGES_PER_BLOCK_SIDE).alias("source_parts"),
        F.ceil(F.max("target_pages") / PAGES_PER_BLOCK_SIDE).alias("target_parts"),
    )
    pairs_with_family_df = (
        pairs.select("source_id", "targets")
        .hint("merge")
        .join(source_stats_df.join(partition_counts_df, "family"), "source_id")
    )
    target_partitions = array_distinct(
        transform(
            "targets", lambda target: _hash_range_partition(target, "target_parts")
        )
    )
    partitioned_df = pairs_with_family_df.withColumn(
        "part", explode(target_partitions)
    ).select(
        xxhash64(
            "family", _hash_range_partition(col("source_id"), "source_parts"), "part"
        ).alias("block"),
        col("source_id").alias("doc_id"),
        F.filter(
            "targets",
            lambda target: _hash_range_partition(target, "target_parts") == col("part"),
        ).alias("targets"),
    )
    distinct_targets = array_distinct(flatten(collect_set("targets"))).alias("targets")
    block_sources_df = partitioned_df.groupBy("block", "doc_id").agg(distinct_targets)
    block_targets_df = (
        block_sources_df.groupBy("block")
        .agg(distinct_targets)
        .select("block", explode("targets").alias("doc_id"))
    )
    return stored(
        block_sources_df.join(block_targets_df, ["block", "doc_id"], "full"), "blocks"
    )


def _hash_range_partition(doc_id: Column, num_partitions_col: str) -> Column:
    """Return a partition index by hash range, so documents in one partition stay together when repartitioned."""
    return shiftright(
        pmod(xxhash64(doc_id), 2**31) * col(num_partitions_col), 31
    ).cast("int")


def _max_source_words(rules: PassageRules) -> int:
    """Return the maximum number of source words that can align with the first ``min_words`` words of a passage."""
    return ceil(rules.min_words / rules.min_identity)


def _extract_contexts(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the word hashes around each seed, padding positions outside the text with the hash of the document ID."""
    radius = _max_source_words(rules) + max(rules.min_words, rules.max_gap)
    window_offsets = np.arange(
        -radius, rules.seed_words + radius + _max_source_words(rules)
    )
    for batch in text_slices(batches):
        hashes, doc_offsets = hash_words(batch["text"])
        all_seeds = batch["seeds"].flatten()
        all_doc_indices = batch["seeds"].value_parent_indices().to_numpy()
        for chunk_start in range(0, len(all_seeds), CONTEXTS_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + CONTEXTS_PER_BATCH)
            seed_columns = dict(
                zip(all_seeds.type.names, all_seeds[chunk].flatten(), strict=True)
            )
            doc_indices = all_doc_indices[chunk]
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            positions = seed_columns.pop("start").to_numpy()[:, None] + window_offsets
            in_bounds = (positions >= 0) & (
                positions < np.diff(doc_offsets)[doc_indices, None]
            )
            window_hashes = hashes.take(
                doc_offsets[doc_indices, None] + positions, mode="clip"
            )
            contexts = np.where(
                in_bounds, window_hashes, mix(doc_ids.view(np.uint64))[:, None]
            ).astype(np.uint32)
            serialized_contexts = to_binary_array(
                contexts.ravel(), np.arange(len(doc_ids) + 1) * len(window_offsets)
            )
            yield {
                "doc_id": doc_ids,
                **seed_columns,
                "pages": np.diff(doc_offsets)[doc_indices] // WORDS_PER_PAGE + 1,
                "context": serialized_contexts,
            }


def _group_targets_by_source(rules: PassageRules, tile: pa.Table) -> Columns:
    """Return a tile's candidate pairs grouped by source, with source and total target page counts."""
    pairs = _filter_candidate_pairs(rules, tile)
    doc_ids = tile["doc_id"].to_numpy()
    pair_order = np.lexsort((pairs["doc_id"], pairs["source_id"]))
    doc_order = np.argsort(doc_ids)
    target_ids = pairs["doc_id"][pair_order]
    source_ids = pairs["source_id"][pair_order]
    doc_ids = doc_ids[doc_order]
    page_counts = tile["pages"].to_numpy()[doc_order]
    group_starts = np.flatnonzero(run_starts(source_ids))
    return {
        "source_id": source_ids[group_starts],
        "targets": pa.ListArray.from_arrays(
            np.append(group_starts, len(target_ids)).astype(np.int32), target_ids
        ),
        "source_pages": page_counts[np.searchsorted(doc_ids, source_ids[group_starts])],
        "target_pages": np.add.reduceat(
            page_counts[np.searchsorted(doc_ids, target_ids)], group_starts
        ),
    }


def _filter_candidate_pairs(rules: PassageRules, tile: pa.Table) -> Columns:
    """Return the pairs that share enough unigrams, bigrams and trigrams, in positions that could form a passage."""
    doc_ids = tile["doc_id"].to_numpy()
    window_words = rules.min_words
    contexts = (
        get_bytes_and_offsets(tile["context"].combine_chunks())[0]
        .view(np.uint32)
        .astype(np.uint64)
        .reshape(len(doc_ids), -1)
    )
    targets, sources = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_target", "is_source")
    )
    is_candidate = doc_ids[targets, None] > doc_ids[sources]
    min_matching_words = window_words * rules.min_identity
    preceding_seeds = tile["follows"].to_numpy()
    is_candidate &= (preceding_seeds[targets, None] != preceding_seeds[sources]) | (
        preceding_seeds[sources] == 0
    )
    for q in (3, 2, 1):
        # Each edit starts a new exact run, and a run of n words contains n - (q - 1) q-grams.
        min_shared_qgrams = (
            min_matching_words
            - (q - 1) * (window_words - min_matching_words + 1)
            - 1e-6
        )
        window_qgrams = window_words - q + 1
        if min_shared_qgrams > 0 and is_candidate.any():
            match_qgrams = _build_qgram_matcher(contexts, targets, sources, q)
            for target_idx in np.flatnonzero(is_candidate.any(axis=1)):
                match_mask = match_qgrams(target_idx)
                is_candidate[target_idx] &= (
                    match_mask.sum(axis=1, dtype=np.int32) >= min_shared_qgrams
                )
                if len(remaining_sources := np.flatnonzero(is_candidate[target_idx])):
                    is_candidate[target_idx, remaining_sources] = (
                        _max_window_count(match_mask[remaining_sources], window_qgrams)
                        >= min_shared_qgrams
                    )
    if is_candidate.any():
        matchers = [
            _build_qgram_matcher(contexts, targets, sources, q)
            for q in (1, 2, rules.anchor_words)
        ]
        for target_idx in np.flatnonzero(is_candidate.any(axis=1)):
            remaining_sources = np.flatnonzero(is_candidate[target_idx])
            is_candidate[target_idx, remaining_sources] = _may_align(
                *(
                    match_qgrams(target_idx)[remaining_sources]
                    for match_qgrams in matchers
                ),
                rules,
            )
    target_idx, source_idx = np.nonzero(is_candidate)
    return {
        "doc_id": doc_ids[targets[target_idx]],
        "source_id": doc_ids[sources[source_idx]],
    }


def _build_qgram_matcher(
    contexts: np.ndarray, targets: np.ndarray, sources: np.ndarray, q: int
) -> Callable[[int], np.ndarray]:
    """Build a function mapping a target index to a mask of its q-grams found in each source, one row per source."""
    positions = np.arange(contexts.size).reshape(contexts.shape)
    qgrams = hash_windows(contexts.ravel(), q)[
        positions[:, : positions.shape[1] - q + 1]
    ]
    vocabulary, target_qgram_ids = np.unique(qgrams[targets], return_inverse=True)
    source_qgram_ids = np.minimum(
        np.searchsorted(vocabulary, qgrams[sources]), len(vocabulary) - 1
    )
    in_vocabulary = vocabulary[source_qgram_ids] == qgrams[sources]
    membership = np.zeros((len(vocabulary), len(sources)), bool)
    membership[source_qgram_ids[in_vocabulary], np.nonzero(in_vocabulary)[0]] = True
    bitmap = np.packbits(membership, axis=1)
    return (
        lambda target_idx: np.unpackbits(
            bitmap[target_qgram_ids[target_idx]], axis=1, count=len(sources)
        )
        .view(bool)
        .T
    )


def _max_window_count(mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return each row's maximum count of true values in a sliding window of ``window_size`` positions."""
    prefix_sums = np.zeros((len(mask), mask.shape[1] + 1), np.int32)
    np.cumsum(mask, axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
    return (prefix_sums[:, window_size:] - prefix_sums[:, :-window_size]).max(axis=1)


def _may_align(
    words: np.ndarray, bigrams: np.ndarray, anchors: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return, for each source, whether the words, bigrams and anchors it shares with the target could form a passage.

    A word missing from the source is an edit, and an edit breaks at most two bigrams. This gives an upper bound on the
    score of any span. A passage starts and ends with an anchor, and has no prefix or suffix with a negative score.
    """
    word_scores = np.where(words, 1, -rules.edit_cost)
    bigram_penalties = np.zeros(words.shape)
    bigram_penalties[:, 1:] = (words[:, :-1] & words[:, 1:] & ~bigrams) * min(
        rules.edit_cost, (rules.edit_cost + 1) / 2
    )
    score_after = np.cumsum(word_scores - bigram_penalties, axis=1)
    score_before = score_after - word_scores
    anchor_starts, anchor_ends = np.zeros((2, *words.shape), bool)
    anchor_starts[:, : anchors.shape[1]] = anchor_ends[:, -anchors.shape[1] :] = anchors
    # The tail of the context window is only used to extend passages that start closer to the seed.
    anchor_starts[:, 1 - rules.min_words - _max_source_words(rules) :] = False
    has_valid_start = score_after + 1e-6 >= np.minimum.accumulate(
        np.where(anchor_starts, score_before, np.inf), axis=1
    )
    has_valid_end = (
        score_before - 1e-6
        <= np.maximum.accumulate(
            np.where(anchor_ends, score_after, -np.inf)[:, ::-1], axis=1
        )[:, ::-1]
    )
    short_window = rules.min_words
    long_window = 2 * rules.min_words
    return (
        _max_window_count(has_valid_start & has_valid_end, short_window) == short_window
    ) | (_max_window_count(has_valid_start, long_window) == long_window)
