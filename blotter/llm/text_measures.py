"""Exact quality metrics for detecting short, noisy and repetitive texts. Words are delimited by ASCII whitespace.

- ``n_words`` and ``word_chars``: the number of words and their total length in code points.
- ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
- ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line. Lines are split on line feeds only.
- ``n_repeat_words``: the number of words covered by a repeated trigram, including its first occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import to_byte_buffer, dictionary_encode, lengths_to_offsets
from blotter.llm.texts import counts_to_row_indices, split_words

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the ``METRICS_SCHEMA`` columns for a batch of texts."""
    words, word_counts = split_words(texts)
    word_chars = np.diff(
        lengths_to_offsets(pc.utf8_length(words).to_numpy())[
            lengths_to_offsets(word_counts)
        ]
    )
    data, offsets = to_byte_buffer(texts)
    symbol_counts = np.diff(np.flatnonzero(_IS_SYMBOL.take(data)).searchsorted(offsets))
    return [
        word_counts,
        word_chars,
        symbol_counts,
        _count_duplicate_lines(texts),
        _count_repeated_words(words, word_counts),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    distinct_lines, line_ids = dictionary_encode(line_lists.flatten())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[line_ids]
    keys = np.sort(
        (
            pc.list_parent_indices(line_lists).to_numpy() * len(distinct_lines)
            + line_ids
        )[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(distinct_lines), minlength=len(texts)
    )


def _count_repeated_words(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    row_idx, (vocab, word_ids) = counts_to_row_indices(word_counts), dictionary_encode(
        words
    )
    starts = np.flatnonzero(row_idx[:-2] == row_idx[2:])
    # Dictionary-encode the bigrams first so that trigram keys fit in 64 bits.
    _, bigram_ids = dictionary_encode(
        (row_idx[starts] * len(vocab) + word_ids[starts]) * len(vocab)
        + word_ids[starts + 1]
    )
    may_repeat = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[may_repeat]
    bigram_ids = bigram_ids[may_repeat]
    _, trigram_ids = dictionary_encode(
        bigram_ids.astype(np.int64) * len(vocab) + word_ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(row_idx), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(row_idx[is_covered], minlength=len(word_counts))
