"""NumPy helpers for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finalizer, and the odd number nearest to 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column without nulls."""
    _, offsets_buffer, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_byte_planes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_binary_array`, but byte-shuffle each row: byte 0 of every value, then byte 1, and so on.

    The high bytes of similar values then form runs, which compress well even if all values are distinct.
    """
    planes = np.ascontiguousarray(data.view(np.uint8).reshape(-1, data.itemsize).T)
    return pc.binary_join_element_wise(
        *(to_binary_array(plane, offsets) for plane in planes), b""
    )


def decode_byte_planes(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of :func:`encode_byte_planes` into a flat array."""
    (data, offsets), itemsize = get_bytes_and_offsets(column), np.dtype(dtype).itemsize
    planes = to_binary_array(
        data, lengths_to_offsets(np.repeat(np.diff(offsets) // itemsize, itemsize))
    )
    plane_bytes, _ = get_bytes_and_offsets(
        planes.take(np.arange(len(planes)).reshape(-1, itemsize).T.ravel())
    )
    return np.stack(plane_bytes.reshape(itemsize, -1), axis=1).ravel().view(dtype)
