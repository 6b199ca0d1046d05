"""Build word shingle sets, with shared shingles globally ordered by ascending document frequency.

Counting every shingle in a corpus is the expensive part of a Jaccard join. The counts are exact, but
postings are shuffled in packed blocks (about nine bytes per posting) rather than as rows, and only
those of shingles found in multiple documents are shuffled back. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    inline,
    zeroifnull,
)

from threatlens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix,
    run_starts,
    sorted_unique,
)
from threatlens.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    stored,
    text_slices,
)
from threatlens.llm.words import hash_windows, hash_words

POSTINGS_PER_BUCKET = 2**20
SLICES_PER_BATCH = 4
# The most frequent shingles would skew their buckets. Up to HOT_SHINGLES shingles, each found in at least
# HOT_HOLDERS documents, are ranked up front, and their postings are spread across all buckets by document.
HOT_SHINGLES, HOT_HOLDERS = 2**19, 1_000
MAX_BROADCAST_COPIES = 2**21

_SET_STATS_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, repeated array<long>, holders array<long>"
_PACKED_POSTINGS_SCHEMA = "bucket int, first_id long, id_steps binary, payload binary"


@dataclass(frozen=True)
class ShingleSets:
    """``members``: ``doc_id``, ``n_shingles`` and the shingle set's ``fingerprint``, for every document.

    ``classes``: the same columns for the lowest id of each distinct non-empty set, plus its number of ``copies``.

    ``shared``: the classes that share shingles with another document, and their ``tokens``. Each token
    identifies one shared shingle, and tokens are sorted by ascending document frequency. Omitted
    shingles are the rarest, so they implicitly sort before the first token.
    """

    members: DataFrame
    classes: DataFrame
    shared: DataFrame


def build_shingle_sets(texts: DataFrame, width: int) -> ShingleSets:
    """Build ``width``-word shingle sets from ``doc_id`` and ``text`` in two scans, without shuffling the text."""
    sc = texts.sparkSession.sparkContext
    set_stats = stored(
        map_texts(texts, partial(_compute_set_stats, width), _SET_STATS_SCHEMA),
        "shingle-census",
    )
    members = set_stats.select("doc_id", "n_shingles", "fingerprint")
    by_set = members.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    classes = stored(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
        "distinct-sets",
    )
    n_postings, n_members = members.agg(
        zeroifnull(F.sum("n_shingles")), count("*")
    ).first()
    # Duplicates only add postings that are dropped later, so filtering them out isn't worth shuffling the text.
    if n_members - classes.count() <= MAX_BROADCAST_COPIES:
        texts = texts.join(
            broadcast(members.join(classes, "doc_id", "left_anti")),
            "doc_id",
            "left_anti",
        )
    buckets = max(n_postings // POSTINGS_PER_BUCKET + 1, sc.defaultParallelism)
    hot = sc.broadcast(_find_hot_tokens(set_stats, buckets))
    postings = map_batches(
        texts, partial(_emit_postings, width, buckets, hot), _PACKED_POSTINGS_SCHEMA
    )
    ranked = map_groups(
        _group_by_bucket(postings),
        partial(_rank_bucket, buckets, hot),
        _PACKED_POSTINGS_SCHEMA,
    )
    shared = map_groups(
        _group_by_bucket(ranked),
        _group_tokens_by_document,
        "doc_id long, tokens array<long>",
    )
    return ShingleSets(
        members, classes, shared.join(classes.drop("fingerprint"), "doc_id")
    )


def _group_by_bucket(parcels: DataFrame) -> GroupedData:
    """Group by bucket, assigning the evenly sized buckets to partitions round-robin; hashing would cause skew."""
    n_partitions = int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parcels.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated, and the count per text. A short text is a single shingle."""
    word_hashes, offsets = hash_words(texts)
    window_hashes = hash_windows(word_hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_unique(window_hashes[start : end - width + 1])
        return hash_windows(word_hashes[start:end], max(end - start, 1))

    shingle_sets = [
        get_shingles(start, end) for start, end in pairwise(offsets.tolist())
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _compute_set_stats(width: int, rows: pa.RecordBatch) -> Columns:
    """Compute each set's size and 128-bit fingerprint. The first row also lists the shingles repeated in the slice."""
    shingles, sizes = _extract_distinct_shingles(rows["text"], width)
    prefix_sums = np.cumsum(np.stack([shingles, mix(shingles)], axis=1), axis=0)
    fingerprints = np.diff(
        np.vstack([np.zeros((1, 2), np.uint64), prefix_sums])[
            lengths_to_offsets(sizes)
        ],
        axis=0,
    )
    distinct, doc_freqs = np.unique(shingles, return_counts=True)
    is_repeated = doc_freqs > 1
    list_offsets = np.minimum(np.arange(len(rows) + 1), 1) * is_repeated.sum()
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": sizes,
        "fingerprint": to_binary_array(
            fingerprints.ravel(), 2 * np.arange(len(rows) + 1)
        ),
        "repeated": pa.ListArray.from_arrays(
            list_offsets, distinct[is_repeated].view(np.int64)
        ),
        "holders": pa.ListArray.from_arrays(list_offsets, doc_freqs[is_repeated]),
    }


def _find_hot_tokens(
    set_stats: DataFrame, reserved_bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot shingles in ascending order and their tokens (at most 8 MB in total)."""
    counts = set_stats.select(inline(arrays_zip("repeated", "holders"))).groupBy(
        "repeated"
    )
    counts = counts.agg(F.sum("holders").alias("holders")).filter(
        col("holders") >= HOT_HOLDERS
    )
    hot = counts.orderBy(desc("holders"), "repeated").limit(HOT_SHINGLES).toArrow()
    shingles = hot["repeated"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], _encode_tokens(
        hot["holders"].to_numpy()[order], reserved_bucket
    )


def _encode_tokens(holders: np.ndarray, bucket: int) -> np.ndarray:
    """Encode a bucket's shingles as tokens: log-scaled document frequency (9 bits), bucket (29) and index (25)."""
    log_freq = (12 * np.log2(holders)).astype(np.int64)
    return log_freq << 54 | bucket << 25 | np.arange(len(holders))


def _lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_values``, and the indices of the matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def _emit_postings(
    width: int, buckets: int, hot: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for slices in batched(text_slices(batches), SLICES_PER_BATCH):
        shingles, sizes = map(
            np.concatenate,
            zip(
                *[_extract_distinct_shingles(rows["text"], width) for rows in slices],
                strict=True,
            ),
        )
        doc_ids = np.repeat(
            np.concatenate([rows["doc_id"].to_numpy() for rows in slices]), sizes
        )
        is_hot, _ = _lookup_sorted(hot.value[0], shingles)
        partition_keys = shingles.copy()
        partition_keys[is_hot] = mix(doc_ids[is_hot].view(np.uint64))
        yield _pack_postings(partition_keys % buckets, doc_ids, shingles)


def _rank_bucket(buckets: int, hot: Broadcast, parcels: pa.Table) -> Columns:
    """Compute a bucket's document frequencies, and emit each shared shingle's token for the documents containing it."""
    doc_ids, shingles = _unpack_postings(parcels)
    distinct, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    tokens = np.zeros(len(distinct), np.int64)
    tokens[doc_freqs > 1] = _encode_tokens(
        doc_freqs[doc_freqs > 1], parcels["bucket"][0].as_py()
    )
    is_hot, hot_indices = _lookup_sorted(hot.value[0], distinct)
    tokens[is_hot] = hot.value[1][hot_indices]
    shared = np.flatnonzero(tokens[inverse])
    return _pack_postings(
        mix(doc_ids[shared].view(np.uint64)) % buckets,
        doc_ids[shared],
        tokens[inverse[shared]],
    )


def _group_tokens_by_document(parcels: pa.Table) -> Columns:
    doc_ids, tokens = _unpack_postings(parcels)
    order = np.lexsort((tokens, doc_ids))
    distinct, counts = np.unique(doc_ids, return_counts=True)
    return {
        "doc_id": distinct,
        "tokens": pa.ListArray.from_arrays(
            lengths_to_offsets(counts), tokens[order].view(np.int64)
        ),
    }


def _pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, payload: np.ndarray
) -> Columns:
    """Pack postings into one row per bucket: 64-bit payloads, and ids delta-encoded in the smallest dtype that fits."""
    order = np.argsort(doc_ids, kind="stable")
    order = order[np.argsort(_downcast(buckets)[order], kind="stable")]
    buckets, doc_ids = buckets[order], doc_ids[order]
    bucket_starts = np.flatnonzero(run_starts(buckets))
    deltas = np.diff(doc_ids, prepend=0).view(np.uint64)
    deltas[bucket_starts] = 0
    offsets = np.append(bucket_starts, len(order))
    return {
        "bucket": buckets[bucket_starts].astype(np.int32),
        "first_id": doc_ids[bucket_starts],
        "id_steps": to_binary_array(_downcast(deltas), offsets),
        "payload": to_binary_array(payload[order], offsets),
    }


def _unpack_postings(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    payloads = parcels["payload"].to_pylist()
    doc_ids = [
        first_id
        + np.cumsum(
            np.frombuffer(deltas, f"u{8 * len(deltas) // len(payload)}"),
            dtype=np.uint64,
        ).view(np.int64)
        for first_id, deltas, payload in zip(
            parcels["first_id"].to_pylist(),
            parcels["id_steps"].to_pylist(),
            payloads,
            strict=True,
        )
    ]
    return np.concatenate(doc_ids), np.frombuffer(b"".join(payloads), np.uint64)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
