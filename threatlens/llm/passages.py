"""Substring deduplication: find and remove passages that exactly or approximately match an earlier document.

1. Extract all word k-mers of each text as seeds, lowercasing only A-Z.
2. Join every seed to its first occurrence in the corpus, so the number of matches grows linearly,
   not quadratically, with the number of documents that share the seed.
3. Chain each document's collinear matches per source, with gap costs, using a Fenwick tree.
4. Align each chain against an excerpt of its source to get the passage and its identity score.
5. A passage's seeds can map to sources that each contain only part of it. Join these stretches again
   on all their windows of ``min_words``, so that no exact duplicate of that length is missed.
6. Match shared seeds that are still outside any passage against all their earlier occurrences, pruning only
   regions that cannot contain a passage, such as a common line in unrelated text. These matches are chained
   and aligned within blocks of texts, so neither the matches nor the document pairs are materialized as rows.

Earlier means a smaller ``doc_id``; repetition within one document is handled by the quality rules.
Null and empty texts have no passages, and long texts are not truncated. Rows with a null ``doc_id`` are
ignored, and rows with the same ``doc_id`` are deduplicated by keeping the maximum text. An empty
input produces an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    inline,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threatlens.llm.arrays import (
    lengths_to_offsets,
    mix,
    encode_byte_planes,
    decode_byte_planes,
    concat_ranges,
    run_starts,
)
from threatlens.llm.chaining import (
    Passage,
    PassageRules,
    align_chain,
    find_collinear_chains,
    merge_spans,
    find_candidate_spans,
)
from threatlens.llm.contexts import (
    candidate_pairs,
    partition_pairs_into_blocks,
    group_open_seeds_by_document,
)
from threatlens.llm.tasks import (
    Columns,
    materialize_for_text_join,
    map_groups,
    map_texts,
    deduplicate_texts_by_id,
    scratch_tables,
    stored,
    prefilter_texts,
)
from threatlens.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_windows,
    find_word_offsets,
    hash_words,
    words,
)
from threatlens.operators.shaping import evaluate_once

CHAINS_PER_SOURCE_ROW = 256
TEXT_BYTES_PER_BUCKET = 2**21
SEED_PASSES = 3

MatchRuns = Iterable[tuple[int, list[list[int]]]]
AlignedSegments = Iterator[tuple[int, int, int, float, int]]

_POSITION_TYPES = {"doc_id": np.int64, "start": np.int32, "length": np.int32}
_SEED_TYPES = _POSITION_TYPES | {"seed": np.int64}
_MATCH_TYPES = _POSITION_TYPES | {
    "source_id": np.int64,
    "source_start": np.int32,
    "is_first": bool,
    "is_common": bool,
}
_DOCUMENT_SEED_FIELDS = ("start", "seed", "is_open")
_CHAINS_SCHEMA = (
    "doc_id long, stretches array<array<int>>, regions array<array<int>>, shared array<array<int>>, "
    "chains array<struct<source_id: long, excerpt_start: int, excerpt_words: int, fragments: array<array<int>>>>"
)
_REGIONS_SCHEMA = "doc_id long, regions array<array<int>>, targets array<array<int>>"
_SEEDS_SCHEMA = (
    "doc_id long, start int, length int, seed long, is_open boolean, follows long"
)
_ALIGNED_SCHEMA = (
    "doc_id long, text_hash long, "
    "passages array<struct<start: int, end: int, source_start: int, identity: double, source_id: long>>, "
    "windows array<struct<start: int, length: int, seed: long, is_found: boolean>>"
)
_SEGMENTS_SCHEMA = "doc_id long, text_hash long, start int, end int, source_start int, identity double, source_id long"


def find_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per duplicate passage, with its ``doc_id`` and zero-based word range ``[start, end)``.

    Overlapping and adjacent passages are merged, so a document's passages are disjoint. ``source_id``,
    ``source_start`` and ``identity`` describe the passage's longest alignment, with ties broken by the
    smallest source id. ``text_hash`` identifies the text that the positions refer to.
    """
    texts = deduplicate_texts_by_id(documents)
    chained = _map_first_matches(
        texts, rules.seed_words, partial(_chain_documents, rules), _CHAINS_SCHEMA
    )
    aligned = _align_chains(chained, texts, rules)

    windows, segments = (
        aligned.select("doc_id", "text_hash", inline(name))
        for name in ("windows", "passages")
    )
    missed_windows = (
        windows.filter("NOT is_found")
        .join(_find_first_occurrences(windows), "seed")
        .filter("source_id < doc_id")
    )
    exact_matches = missed_windows.withColumns(
        {"end": col("start") + col("length"), "identity": lit(1.0)}
    )
    known_passages = stored(
        segments.union(exact_matches.select(*segments.columns)), "passages"
    )
    return _merge_adjacent_segments(
        known_passages.union(
            _find_remaining_passages(texts, chained, known_passages, rules)
        )
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages and their trailing whitespace from each row's ``text``.

    Adds or replaces the ``removed_words`` and ``passages`` columns; other columns are preserved.
    Joins on both id and text hash, so a different text with the same id is left unchanged.
    """
    passage_struct = struct("start", "end", "source_id", "source_start", "identity")
    removals = passages.groupBy("doc_id", "text_hash").agg(
        F.sum(col("end") - col("start")).alias("removed_words"),
        sort_array(collect_list(passage_struct)).alias("passages"),
    )
    rows = documents.select(struct("*").alias("row"))
    join_condition = (col("row.doc_id") == col("doc_id")) & (
        xxhash64("row.text") == col("text_hash")
    )
    text = when(
        isnotnull("passages"), _strip_passages(col("row.text"), col("passages"))
    ).otherwise(col("row.text"))
    cleaned_row = (
        col("row")
        .withField("text", text)
        .withField("removed_words", coalesce("removed_words", lit(0)))
        .withField("passages", coalesce("passages", array()))
    )
    return rows.join(
        materialize_for_text_join(removals, "cuts"), join_condition, "left"
    ).select(inline(array(cleaned_row)))


def _strip_passages(text: Column, passages: Column) -> Column:
    starts = array_prepend(passages["end"], 0)

    def get_remaining_words(tokens: Column) -> Column:
        ends = array_append(passages["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    spaced_words = regexp_extract_all(
        text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return concat_ws(
        "",
        regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
        transform(array(spaced_words), get_remaining_words)[0],
    )


def _map_first_matches(
    texts: DataFrame, k: int, map_fn: Callable[[MatchRuns], Columns], schema: str
) -> DataFrame:
    """Match each document's shared k-mers to their first occurrences, apply ``map_fn`` and materialize the result.

    With one k-mer per word, the k-mers are larger than the texts. They are therefore packed by hash bucket,
    and each pass shuffles only a subset of the buckets. The matches are then repacked by document group.
    """
    buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1
    match_fn = partial(_match_bucket, k, buckets)
    pass_results = []
    with scratch_tables(texts.sparkSession, "matches") as materialize:
        for pass_index in range(min(SEED_PASSES, buckets)):
            packed_seeds = map_texts(
                texts,
                partial(_extract_packed_seeds, k, buckets, pass_index),
                _packed_schema(_SEED_TYPES),
            )
            pass_results.append(
                materialize(
                    map_groups(
                        packed_seeds.groupBy("bucket"),
                        match_fn,
                        _packed_schema(_MATCH_TYPES),
                    )
                )
            )
        groups = reduce(DataFrame.union, pass_results).groupBy("bucket")
        result = map_groups(
            groups,
            lambda cells: map_fn(
                _merge_match_runs(k, _unpack_columns(cells, _MATCH_TYPES))
            ),
            schema,
        )
        return stored(result, "matched")


def _find_remaining_passages(
    texts: DataFrame, chained: DataFrame, known_passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find more passages by matching seeds not covered by ``known_passages`` against all earlier occurrences.

    The number of matches is quadratic in a seed's document frequency. Regions around common seeds are therefore
    first narrowed to spans with enough short matches for a passage, and documents to pairs with sufficiently
    similar contexts. Both filters are upper bounds on an alignment, so they cause no false negatives.
    """
    docs_with_regions = chained.filter("size(regions) > 0")
    region_texts = texts.join(
        materialize_for_text_join(
            docs_with_regions.select("doc_id", "regions"), "regions"
        ),
        "doc_id",
    )
    candidate_regions = _map_first_matches(
        region_texts,
        rules.anchor_words,
        partial(_narrow_regions, rules),
        _REGIONS_SCHEMA,
    )
    covered_spans = known_passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("cuts")
    )
    spans = candidate_regions.join(
        docs_with_regions.select("doc_id", "shared"), "doc_id"
    ).join(covered_spans, "doc_id", "left")
    inputs = texts.join(materialize_for_text_join(spans, "narrow-regions"), "doc_id")
    with scratch_tables(texts.sparkSession, "region-seeds") as materialize:
        doc_seeds = group_open_seeds_by_document(
            materialize(
                map_texts(
                    inputs,
                    partial(_extract_region_seeds, rules.seed_words),
                    _SEEDS_SCHEMA,
                )
            )
        )
    blocks = partition_pairs_into_blocks(candidate_pairs(doc_seeds, texts, rules))
    seeds = transform(
        "seeds",
        lambda seed: struct(
            *(seed[name].alias(name) for name in _DOCUMENT_SEED_FIELDS)
        ),
    )
    candidate_docs = prefilter_texts(blocks, texts).join(
        doc_seeds.withColumn("seeds", seeds).hint("merge"), "doc_id"
    )
    inputs = candidate_docs.withColumn("text_hash", xxhash64("text")).join(
        blocks.hint("merge"), "doc_id"
    )
    return stored(
        map_groups(
            inputs.groupBy("block"), partial(_align_block, rules), _SEGMENTS_SCHEMA
        ),
        "further-passages",
    )


def _align_block(rules: PassageRules, block: pa.Table) -> Columns:
    """Match, chain and align each target's open seeds against its sources, dropping nested passages."""
    doc_ids = block["doc_id"].to_pylist()
    texts = [text.as_py().lower() for text in block["text"].cast(pa.binary())]
    sources_by_target = defaultdict(list)
    for row, target_ids in enumerate(block["targets"].to_pylist()):
        if target_ids:
            seed_positions = defaultdict(list)
            for start, seed, _ in _get_document_seeds(block, row):
                seed_positions[seed].append(start)
            source = (
                doc_ids[row],
                texts[row],
                find_word_offsets(texts[row]),
                seed_positions,
            )
            for doc_id in target_ids:
                sources_by_target[doc_id].append(source)
    segments = {
        name: [] for name in ("doc_id", "text_hash", *Passage._fields, "source_id")
    }
    for row, doc_id in enumerate(doc_ids):
        if doc_id in sources_by_target:
            open_seeds = [
                (start, seed)
                for start, seed, is_open in _get_document_seeds(block, row)
                if is_open
            ]
            for passage in _drop_nested_passages(
                _align_sources(
                    texts[row].split(), open_seeds, sources_by_target[doc_id], rules
                )
            ):
                segment = (doc_id, block["text_hash"][row].as_py(), *passage)
                for column, value in zip(segments.values(), segment, strict=True):
                    column.append(value)
    return segments


def _get_document_seeds(block: pa.Table, row: int) -> list[tuple[int, int, bool]]:
    fields = block["seeds"][row].values.flatten()
    return sorted(
        zip(
            *(field.to_numpy(zero_copy_only=False).tolist() for field in fields),
            strict=True,
        )
    )


def _align_sources(
    target_words: list[bytes],
    open_seeds: list[tuple],
    sources: list[tuple],
    rules: PassageRules,
) -> AlignedSegments:
    """Yield the passages found by chaining and aligning every occurrence of ``open_seeds`` in ``sources``."""
    for source_id, text, offsets, seed_positions in sources:
        matches = (
            (x, source_id, y, rules.seed_words)
            for x, seed in open_seeds
            for y in seed_positions.get(seed, ())
        )
        for _, excerpt_start, length, fragments in _build_chains(matches, rules):
            excerpt = text[
                offsets[excerpt_start] : offsets[
                    min(excerpt_start + length, len(offsets) - 1)
                ]
            ]
            yield from _align_excerpt(
                target_words, rules, source_id, excerpt_start, fragments, excerpt
            )


def _drop_nested_passages(passages: AlignedSegments) -> AlignedSegments:
    """Yield the passages not contained in another. For identical spans, keep the smallest source id."""
    max_end = 0
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[-1], p)):
        if passage[1] > max_end:
            max_end = passage[1]
            yield passage


def _narrow_regions(rules: PassageRules, runs: MatchRuns) -> Columns:
    """Return the ``regions`` that may contain a passage or its source, and the ``targets`` that may contain a passage."""
    result = {"doc_id": [], "regions": [], "targets": []}
    for doc_id, matches in runs:
        shared_spans = ((start, start + length) for start, length, *_ in matches)
        duplicate_spans = (
            (start, start + length)
            for start, length, source_id, *_ in matches
            if source_id < doc_id
        )
        # A source span can be shorter than min_words because the duplicate may contain insertions.
        if regions := find_candidate_spans(
            shared_spans, int(rules.min_words * rules.min_identity), rules
        ):
            result["doc_id"].append(doc_id)
            result["regions"].append(regions)
            result["targets"].append(
                find_candidate_spans(duplicate_spans, rules.min_words, rules)
            )
    return result


def _extract_region_seeds(k: int, rows: pa.RecordBatch) -> Columns:
    """Extract the ``shared`` seeds in ``regions``. ``is_open`` flags those with a word in ``targets`` but not in ``cuts``.

    ``follows`` is the seed starting one word earlier, or 0 if there is none or only the current seed is open.
    """
    positions, kmers, offsets = _hash_kmers(k, rows)
    positions = positions[_kmer_start_mask(rows["shared"], offsets, k)[positions]]
    row_indices, seeds = _seeds_by_hash(k, rows, positions, kmers, offsets)
    starts = offsets[row_indices] + seeds["start"]
    ends = starts + seeds["length"]
    open_cumsum = lengths_to_offsets(
        _kmer_start_mask(rows["targets"], offsets)
        & ~_kmer_start_mask(rows["cuts"], offsets)
    )
    is_open = open_cumsum[ends] > open_cumsum[starts]
    prev_seed = np.zeros(offsets[-1] + len(rows), np.int64)
    prev_is_open = np.zeros(offsets[-1] + len(rows), bool)
    padded_starts = starts + row_indices
    prev_seed[padded_starts + 1], prev_is_open[padded_starts + 1] = (
        seeds["seed"],
        is_open,
    )
    return {
        **seeds,
        "is_open": is_open,
        "follows": np.where(
            is_open & ~prev_is_open[padded_starts], 0, prev_seed[padded_starts]
        ),
    }


def _kmer_start_mask(spans: pa.Array, offsets: np.ndarray, k: int = 1) -> np.ndarray:
    """Return a mask of the words that start a k-mer contained in one of their text's spans."""
    mask = np.zeros(offsets[-1], bool)
    for (doc_start, doc_end), doc_spans in zip(
        pairwise(offsets), spans.to_pylist(), strict=True
    ):
        for start, end in doc_spans or []:
            mask[doc_start:doc_end][start : max(end - k + 1, 0)] = True
    return mask


def _hash_kmers(
    k: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return k-mer start positions (within ``regions`` if present), the k-mer hash at each word, and text offsets."""
    hashes, offsets = hash_words(rows["text"])
    positions = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - k + 1, 0))
    if "regions" in rows.column_names:
        positions = positions[_kmer_start_mask(rows["regions"], offsets, k)[positions]]
    return positions, hash_windows(hashes, k), offsets


def _seeds_by_hash(
    k: int,
    rows: pa.RecordBatch,
    positions: np.ndarray,
    kmers: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, Columns]:
    row_indices, seeds = _seeds_at(
        positions[np.argsort(kmers[positions], kind="stable")], kmers, offsets, k
    )
    return row_indices, {"doc_id": rows["doc_id"].to_numpy()[row_indices], **seeds}


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )


def _packed_schema(dtypes: dict) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])


def _pack_by_bucket(
    columns: Columns, bucket: np.ndarray, doc_keys: np.ndarray
) -> Columns:
    """Pack the columns into one row per bucket, sorted by ``doc_keys`` so that repeated ids compress well."""
    order = np.lexsort((doc_keys, bucket))
    bucket_starts = np.flatnonzero(run_starts(bucket[order]))
    packed = {
        name: encode_byte_planes(column[order], np.append(bucket_starts, len(order)))
        for name, column in columns.items()
    }
    return {"bucket": bucket[order[bucket_starts]].astype(np.int64), **packed}


def _unpack_columns(cells: pa.Table, dtypes: dict) -> Columns:
    return {
        name: decode_byte_planes(cells[name].combine_chunks(), dtype)
        for name, dtype in dtypes.items()
    }


def _extract_packed_seeds(
    k: int, buckets: int, share: int, rows: pa.RecordBatch
) -> Columns:
    """Extract and pack the k-mers whose hash-range bucket is assigned to pass number ``share``."""
    positions, kmers, offsets = _hash_kmers(k, rows)
    positions = positions[
        _hash_to_bucket(kmers[positions], buckets) % SEED_PASSES == share
    ]
    row_indices, seeds = _seeds_by_hash(k, rows, positions, kmers, offsets)
    return _pack_by_bucket(
        seeds,
        _hash_to_bucket(seeds["seed"], buckets),
        row_indices.astype(np.min_scalar_type(len(rows))),
    )


def _match_bucket(k: int, groups: int, cells: pa.Table) -> Columns:
    """Match a bucket's shared seeds to their first occurrences and repack them into ``groups`` buckets by document."""
    columns = _unpack_columns(cells, _SEED_TYPES).values()
    doc_id, start, _, seed = columns
    order = np.argsort(seed)
    is_group_start = run_starts(seed[order])
    order = order[~(is_group_start & np.roll(is_group_start, -1))]
    order = order[np.lexsort((start[order], doc_id[order], seed[order]))]
    doc_id, start, length, seed = (column[order] for column in columns)
    group_starts = np.flatnonzero(run_starts(seed))
    counts = np.diff(group_starts, append=len(seed))
    first_index, count, max_length = (
        np.repeat(values, counts)
        for values in (group_starts, counts, np.maximum.reduceat(length, group_starts))
    )
    matches = {
        "doc_id": doc_id,
        "start": start,
        "length": length,
        "source_id": doc_id[first_index],
        "source_start": start[first_index],
        # A seed that overlaps itself in any document may match its first occurrence at an offset.
        "is_first": run_starts(seed) & (max_length == k),
        "is_common": count > 2,
    }
    is_shared = doc_id[first_index] < doc_id[first_index + count - 1]
    shared = {name: column[is_shared] for name, column in matches.items()}
    return _pack_by_bucket(
        shared,
        _hash_to_bucket(mix(shared["doc_id"].view(np.uint64)), groups),
        shared["doc_id"],
    )


def _seeds_at(
    positions: np.ndarray, kmers: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, Columns]:
    """Return the row indices and seeds at ``positions``, merging a self-overlapping k-mer into one longer seed."""
    row_indices = np.searchsorted(offsets, positions, side="right") - 1
    is_first = (
        run_starts(kmers[positions])
        | run_starts(row_indices)
        | (np.diff(positions, prepend=0) > k)
    )
    first_pos = positions[is_first]
    last_pos = positions[np.roll(is_first, -1)]
    row_indices = row_indices[is_first]
    start = (first_pos - offsets[row_indices]).astype(np.int32)
    length = (last_pos - first_pos + k).astype(np.int32)
    return row_indices, {
        "start": start,
        "length": length,
        "seed": kmers[first_pos].view(np.int64),
    }


def _find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the first occurrence (``source_id``, ``source_start``) of each ``seed`` found in multiple documents."""
    # A 28-digit decimal encodes the (document, position) sort key while still allowing hash aggregation.
    sort_key = col("doc_id").cast("decimal(19)") * 2**31 + col("start")
    first_occurrences = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        min_by("start", sort_key).alias("source_start"),
        F.max("doc_id").alias("last_id"),
        F.max("length").alias("longest"),
    )
    return stored(
        first_occurrences.filter("source_id < last_id").drop("last_id"), "shared-seeds"
    )


def _merge_match_runs(k: int, matches: Columns) -> MatchRuns:
    """Sort each document's matches and merge consecutive ones into runs. The last field is the matched word count."""
    order = np.lexsort((matches["start"], matches["doc_id"]))
    doc_id, *columns = (matches[name][order] for name in _MATCH_TYPES)
    start, length, source_id, source_start, *flags = columns
    indices = np.arange(len(order))
    run_keys = (
        doc_id,
        start - indices,
        length,
        source_id,
        source_start - indices,
        *flags,
    )
    run_offsets = np.flatnonzero(
        np.logical_or.reduce([length > k, *map(run_starts, run_keys)])
    )
    extra_words = np.diff(run_offsets, append=len(order)) - 1
    runs = np.column_stack(
        [*(column[run_offsets] for column in columns), k + extra_words]
    )
    runs[:, 1] += extra_words
    doc_starts = np.flatnonzero(run_starts(doc_id[run_offsets]))
    doc_runs = (
        runs[doc_start:doc_end].tolist()
        for doc_start, doc_end in pairwise([*doc_starts, len(runs)])
    )
    return zip(doc_id[run_offsets[doc_starts]].tolist(), doc_runs, strict=True)


def _chain_documents(rules: PassageRules, runs: MatchRuns) -> Columns:
    result = {"doc_id": [], "stretches": [], "regions": [], "shared": [], "chains": []}
    for doc_id, matches in runs:
        fields = _chain_document(doc_id, matches, rules)
        if any(fields):
            for column, value in zip(result.values(), (doc_id, *fields), strict=True):
                column.append(value)
    return result


def _chain_document(
    doc_id: int, matches: list[list[int]], rules: PassageRules
) -> tuple[list, ...]:
    """Return a document's stretches, regions, shared seed spans and match chains.

    A stretch is a span of at least ``min_words`` fully covered by shared seeds. A region is the maximum extent of
    a chain through a common seed. A common seed occurs more than twice, so its first occurrence can mask another.
    """
    padding = rules.min_words
    common_starts = [start for start, *_, is_common, _ in matches if is_common]
    shared_spans = merge_spans((start, start + length) for start, length, *_ in matches)
    chainable_spans = merge_spans(shared_spans, rules.max_gap)
    regions = merge_spans(
        (max(start - padding, 0), end + padding)
        for start, end in chainable_spans
        if bisect_left(common_starts, start) < bisect_left(common_starts, end)
    )
    covered_spans = merge_spans(
        (start, start + length)
        for start, length, _, _, is_first, *_ in matches
        if not is_first
    )
    stretches = [
        [start, end] for start, end in covered_spans if end - start >= rules.min_words
    ]
    source_matches = (
        (x, source_id, y, n_matched)
        for x, _, source_id, y, *_, n_matched in matches
        if source_id != doc_id
    )
    return stretches, regions, shared_spans, _build_chains(source_matches, rules)


def _build_chains(
    matches: Iterable[tuple[int, int, int, int]], rules: PassageRules
) -> list[tuple]:
    """Build chains from one document's sorted matches, each with its source id and required excerpt range."""
    padding = rules.min_words
    diagonals = defaultdict(list)
    fragments_by_source = defaultdict(list)
    for start, source_id, source_start, n_matched in matches:
        diagonals[source_id, source_start - start].append((start, start + n_matched))
    for (source_id, shift), spans in diagonals.items():
        fragments_by_source[source_id] += [
            (start, start + shift, end - start) for start, end in merge_spans(spans)
        ]
    chains = []
    for source_id, fragments in fragments_by_source.items():
        for chain in find_collinear_chains(fragments, rules):
            excerpt_start, excerpt_end = (
                max(chain[0][1] - padding, 0),
                chain[-1][1] + chain[-1][2] + padding,
            )
            chains.append(
                (
                    source_id,
                    excerpt_start,
                    excerpt_end - excerpt_start,
                    [[x, y - excerpt_start, n] for x, y, n in chain],
                )
            )
    return chains


def _align_chains(
    chained: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align the chains, materializing excerpts first so that sources and targets don't use disk space at the same time."""
    chained = chained.filter("size(stretches) + size(chains) > 0").drop(
        "regions", "shared"
    )
    with scratch_tables(texts.sparkSession, "excerpts") as materialize:
        excerpts = (
            materialize(_attach_source_excerpts(chained, texts))
            .groupBy("doc_id")
            .agg(collect_list("chain").alias("chains"))
        )
        # Force a sort-merge join: excerpts of one source compress so well that Spark would wrongly broadcast them.
        inputs = chained.drop("chains").join(excerpts.hint("merge"), "doc_id", "left")
        inputs = inputs.join(prefilter_texts(chained, texts), "doc_id").withColumn(
            "text_hash", xxhash64("text")
        )
        return stored(
            map_texts(inputs, partial(_align_documents, rules), _ALIGNED_SCHEMA),
            "alignments",
        )


def _attach_source_excerpts(chained: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the surrounding source excerpt to each chain.

    Each source is tokenized once per bounded batch of chains, and only the excerpts are passed downstream.
    """
    chains = chained.select("doc_id", inline("chains"))
    salt_counts = chains.groupBy("source_id").agg(
        ceil(F.count("*") / CHAINS_PER_SOURCE_ROW).alias("parts")
    )
    salted = chains.join(
        stored(salt_counts.filter("parts > 1"), "hot-sources"), "source_id", "left"
    )
    requests = salted.groupBy(
        "source_id", pmod(xxhash64("doc_id"), col("parts")).alias("part")
    ).agg(
        collect_list(
            struct("doc_id", "excerpt_start", "excerpt_words", "fragments")
        ).alias("requests")
    )
    source_texts = prefilter_texts(
        chains.select(col("source_id").alias("doc_id")), texts
    )
    sources = requests.join(source_texts.toDF("source_id", "text"), "source_id")
    exploded_requests = evaluate_once(sources, words=words(col("text"))).select(
        "source_id", "words", inline("requests")
    )
    excerpt = array_join(
        F.slice("words", col("excerpt_start") + 1, "excerpt_words"), " "
    )
    chain = struct(
        "source_id",
        "excerpt_start",
        "fragments",
        excerpt.cast("binary").alias("excerpt"),
    )
    return exploded_requests.select("doc_id", chain.alias("chain"))


def _align_excerpt(
    target_words: list[bytes],
    rules: PassageRules,
    source_id: int,
    excerpt_start: int,
    fragments: list,
    excerpt: bytes,
) -> AlignedSegments:
    """Yield one chain's passages, with ``source_start`` relative to the full source and ``source_id`` appended."""
    for passage in align_chain(target_words, excerpt.lower().split(), fragments, rules):
        yield (
            *passage._replace(source_start=passage.source_start + excerpt_start),
            source_id,
        )


def _align_documents(rules: PassageRules, rows: pa.RecordBatch) -> Columns:
    """Return each document's aligned passages and the windows in its stretches that no exact match covers.

    ``is_found`` flags windows fully covered by passages. These need no source, but can be the source of another.
    """
    hashes, offsets = hash_words(rows["text"])
    is_unmatched = np.zeros(len(hashes), bool)
    is_uncovered = np.ones(len(hashes), bool)
    passages = []
    for row, text in enumerate(rows["text"].cast(pa.binary())):
        target_words = text.as_py().lower().split()
        segments = []
        for chain in rows["chains"][row].as_py() or []:
            segments += _align_excerpt(target_words, rules, **chain)
        window_starts = is_unmatched[
            offsets[row] : offsets[row]
            + max(len(target_words) - rules.min_words + 1, 0)
        ]
        for start, end in rows["stretches"][row].as_py():
            window_starts[start : end - rules.min_words + 1] = True
        for start, end, _, identity, _ in segments:
            is_uncovered[offsets[row] + start : offsets[row] + end] = False
            if identity == 1:
                window_starts[start : end - rules.min_words + 1] = False
        passages.append(sorted(set(segments)))
    window_hashes = hash_windows(hashes, rules.min_words)
    positions = np.flatnonzero(is_unmatched)
    # Sort each text's identical windows together so that a periodic stretch yields one seed per word of its period.
    positions = positions[
        np.lexsort(
            (
                window_hashes[positions],
                np.searchsorted(offsets, positions, side="right"),
            )
        )
    ]
    row_indices, seeds = _seeds_at(positions, window_hashes, offsets, rules.min_words)
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    seed_starts = offsets[row_indices] + seeds["start"]
    seeds["is_found"] = (
        uncovered_cumsum[seed_starts] == uncovered_cumsum[seed_starts + seeds["length"]]
    )
    doc_windows = pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(rows) + 1)),
        pa.StructArray.from_arrays(seeds.values(), list(seeds)),
    )
    return {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "passages": passages,
        "windows": doc_windows,
    }


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = segments.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("passage", count_if("opens").over(window_spec))
    longest_segment = F.min(
        struct(
            col("start") - col("end"), "source_id", "start", "source_start", "identity"
        )
    )
    merged = numbered.groupBy("doc_id", "passage", "text_hash").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        longest_segment.alias("longest"),
    )
    return merged.select(
        "doc_id",
        "start",
        "end",
        "longest.source_id",
        "longest.source_start",
        "longest.identity",
        "text_hash",
    )
