"""Word shingle sets, MinHash signatures and exact pairwise overlap counts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    to_binary_array,
    hash_windows,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    matrix_to_list_array,
    find_run_offsets,
)
from blotter.llm.texts import build_byte_classes, hash_tokens, counts_to_row_indices

MINWISE_TOKENS = 128

# A sketch packs two bits of each MinHash token into 64-bit words.
SKETCH_WORDS = MINWISE_TOKENS * 2 // 64

SUMMARY_SCHEMA = (
    "n_shingles long, fingerprint binary, tokens array<int>, sketch array<long>"
)

# Shingles in at most this many of the compared sets are counted pairwise; the rest use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 12
_MATRIX_CELLS = 1 << 22

_WORD_BYTE_CLASSES = build_byte_classes()
_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64)
) | np.uint64(1)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has a single shingle containing all
    of them, and a text with no words has no shingles.
    """
    word_hashes, word_counts = hash_tokens(texts, _WORD_BYTE_CLASSES)
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = word_hashes
    window_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    shingles = hash_windows(padded, shingle_size)[
        expand_ranges(starts[:-1], window_counts)
    ]
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = find_run_offsets(shingles, counts_to_row_indices(window_counts))[:-1]
    return shingles[distinct_idx], distinct_idx.searchsorted(offsets)


def summarize(texts: pa.Array, shingle_size: int) -> list:
    """Compute the ``SUMMARY_SCHEMA`` columns. Texts with identical shingle sets have the same 128-bit fingerprint."""
    shingles, offsets = compute_shingle_sets(texts, shingle_size)
    shingle_counts = np.diff(offsets)
    nonempty_idx = np.flatnonzero(shingle_counts)
    starts = offsets[nonempty_idx]

    fingerprints = np.zeros((len(texts), 2), np.uint64)
    fingerprints[nonempty_idx] = np.stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(shingles), starts)], 1
    )
    min_hashes = np.zeros((len(texts), MINWISE_TOKENS), np.uint64)
    permuted = np.empty_like(shingles)
    for column, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        min_hashes[nonempty_idx, column] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    tokens = mix64(min_hashes).astype(np.int32)
    sketches = np.packbits(np.hstack([tokens & 1, tokens & 2]), axis=1).view(np.int64)
    binary_fingerprints = to_binary_array(
        fingerprints.ravel(), 2 * np.arange(len(texts) + 1)
    )
    return [
        shingle_counts,
        binary_fingerprints,
        matrix_to_list_array(tokens),
        matrix_to_list_array(sketches),
    ]


def count_pairwise_overlaps(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Return a strictly upper triangular matrix of intersection sizes for the concatenated shingle sets."""
    order = shingles.argsort()
    num_sets = len(set_sizes)
    set_ids = counts_to_row_indices(set_sizes).astype(np.int32)[order]
    run_offsets = find_run_offsets(shingles[order])
    starts = run_offsets[:-1]
    doc_freqs = np.diff(run_offsets)

    is_rare = (doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD)
    positions = expand_ranges(starts[is_rare], doc_freqs[is_rare])
    ends = np.repeat(run_offsets[1:][is_rare], doc_freqs[is_rare])
    overlaps = np.zeros(num_sets * num_sets, np.int32)
    for step in range(1, min(num_sets, _RARE_SHINGLE_THRESHOLD)):
        in_bounds = positions + step < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
        np.add.at(
            overlaps,
            set_ids[positions] * num_sets + set_ids[positions + step],
            np.int32(1),
        )
    overlaps = (
        overlaps.reshape(num_sets, num_sets) + overlaps.reshape(num_sets, num_sets).T
    )

    common_idx = np.flatnonzero(doc_freqs > _RARE_SHINGLE_THRESHOLD)
    chunk_size = _MATRIX_CELLS // num_sets
    for chunk_start in range(0, len(common_idx), chunk_size):
        chunk = common_idx[chunk_start : chunk_start + chunk_size]
        incidence = np.zeros((len(chunk), num_sets), np.float32)
        incidence[
            counts_to_row_indices(doc_freqs[chunk]),
            set_ids[expand_ranges(starts[chunk], doc_freqs[chunk])],
        ] = 1
        overlaps += (incidence.T @ incidence).astype(np.int32)
    return np.triu(overlaps, 1)
