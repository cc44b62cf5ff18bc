"""Ragged arrays and hashes, for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given stretches, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, and each value's position among them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each stretch of ``values`` between two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def concat_binary_groups(
    values: pa.Array, picks: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """For each stretch of ``picks`` between two offsets, the binary values that it picks, end to end."""
    data, ends = to_byte_buffer(values.take(picks))
    return to_binary_array(data, ends[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one. The shifts and factors are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each non-empty span, read eight at a time."""
    eight_from = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    reads = (ends - starts + 7) >> 3
    at = np.repeat(starts, reads) + 8 * expand_ranges(0, reads)
    left = (np.repeat(ends, reads) - at).astype(np.uint64)
    own_bytes = eight_from[at] << (64 - 8 * np.minimum(left, 8))
    return np.add.reduceat(
        mix64(mix64(own_bytes) + left), lengths_to_offsets(reads)[:-1]
    )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes, which depends on their order."""
    count = max(0, len(hashes) - size + 1)
    windows = hashes[:count]
    for step in range(1, size):
        windows = mix64(windows) + hashes[step : step + count]
    return mix64(windows)
