"""Tokenize texts inside Spark tasks using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from threatlens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)
from threatlens.llm.tasks import Columns, map_texts
from threatlens.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Per-worker cache limits: number of pieces and bytes per piece. A full cache takes about 60 MB.
CACHED_PIECES, LONGEST_CACHED_PIECE = 320_000, 48
PIECES_PER_CALL = 128

_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?()"#$%&*'))
_PLAIN_TOKEN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)


def resolve_tokenizer_path(
    directory: str | None = None, name: str = DEFAULT_TOKENIZER
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition (a few megabytes), so that executors don't need access to the file."""
    with open(path, encoding="utf-8") as definition:
        return spark.sparkContext.broadcast(definition.read())


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    A byte-level BPE never merges across pre-tokenizer boundaries. For such a tokenizer, texts
    are split at guaranteed boundaries, and each distinct piece is encoded only once.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._by_pieces:
            return self._encode_whole(texts)
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        lengths = np.fromiter(map(len, encoded), np.int64) // 4
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        return (
            ids,
            lengths_to_offsets(lengths[indices])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)

    def _look_up(self, pieces: pa.Array) -> list[bytes]:
        """Return each piece's token ids. A full cache evicts its newer half, since common pieces are seen first."""
        if len(self._known) > CACHED_PIECES:
            self._known = dict(islice(self._known.items(), CACHED_PIECES // 2))
        cache_keys = pieces.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, cache_keys))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            misses,
            self._encode_pieces(pieces.take(np.array(misses, np.int64))),
            strict=True,
        ):
            encoded[i] = ids
            if len(cache_keys[i]) <= LONGEST_CACHED_PIECE:
                self._known[cache_keys[i]] = ids
        return encoded

    def _encode_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Batch pieces that meet at a safe boundary into one tokenizer call, then split the ids using token lengths."""
        data, offsets = get_bytes_and_offsets(pieces)
        is_batch_boundary = ~_safe_split_mask(data)[offsets]
        is_batch_boundary[::PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_batch_boundary]).view(pa.string())
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the Python worker's shared encoder, so that later tasks reuse its piece cache."""
    return Encoder(definition)


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including one end-of-document token. Null text counts as empty."""
    count_tokens = partial(
        _count_batch_tokens, broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    )
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_texts(texts, count_tokens, "doc_id long, n_tokens long")


def _count_batch_tokens(tokenizer: Broadcast, rows: pa.RecordBatch) -> Columns:
    _, offsets = encoder_for(tokenizer.value).encode(rows["text"])
    return {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets) + 1}


def _splits_at_words(definition: dict) -> bool:
    """Check for a plain byte-level BPE with the standard split pattern and no added token that spans a boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    spans_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not _PLAIN_TOKEN.fullmatch(token["content"])
        for token in definition.get("added_tokens", [])
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition.get("normalizer")
            or spans_boundaries
        )
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag whitespace after a visible character and punctuation after a letter, over all bytes plus the end offset."""
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    # No two-byte character at or above U+00C0 is whitespace.
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (after_visible & is_space(current)) | (
        after_letter & _IS_PUNCTUATION.take(current)
    )
    return is_boundary
