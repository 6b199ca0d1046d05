"""Tokenization on ASCII whitespace, as Spark column expressions and as word hashes for NumPy steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from threatlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def words(text: Column) -> Column:
    """Split text into words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and their offsets. Null is treated as empty."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the text length."""
    boundaries = np.flatnonzero(
        np.diff(is_space(np.frombuffer(text, np.uint8)), prepend=True)
    )
    return np.append(boundaries[::2], len(text))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and each text's offsets into the hash array."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    return _hash_spans(data, starts, ends), np.searchsorted(starts, text_offsets)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one combined hash per sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix(combined)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. The remaining byte count encodes each chunk's position in its span."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    byte_offsets = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, n_chunks) - byte_offsets
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunks = uint64_view[byte_offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix(mix(chunks) + remaining_bytes.view(np.uint64)), chunk_offsets[:-1]
    )
