"""BPE merges: vectorized encoding of short words and merging of independently encoded leaves.

Token IDs are little-endian 32-bit integers. In this module, the last ID of each word has ``END_OF_WORD_FLAG`` set.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    concat_binary_groups,
    dictionary_encode,
    lengths_to_offsets,
    expand_ranges,
)
from blotter.llm.bpe_words import (
    ADDED_TOKEN,
    BYTE_TO_CHAR,
    MIN_LEAF_BYTES,
    WORD_END,
    split_into_leaves,
)

ID = np.dtype("<u4")
END_OF_WORD_FLAG = 1 << 30
_TOKEN_ID_MASK = END_OF_WORD_FLAG - 1
_NO_MERGE = np.iinfo(np.uint32).max


def strip_flags(encoded: pa.Array) -> pa.Array:
    """Clear the end-of-word flag from every token ID."""
    data, offsets = to_byte_buffer(encoded)
    return to_binary_array(data.view(ID) & _TOKEN_ID_MASK, offsets // ID.itemsize)


class MergeTable:
    """The merge rules of a BPE model. Rules listed earlier apply first, and ties go to the leftmost pair."""

    def __init__(self, model: Mapping) -> None:
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-pair models are supported")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs], ID)
        self._inner = np.array([vocab[char] for char in BYTE_TO_CHAR], ID)
        self._final = np.array(
            [vocab[char + suffix] | END_OF_WORD_FLAG for char in BYTE_TO_CHAR], ID
        )

    def encode(self, marked_texts: pa.Array) -> pa.Array:
        """Encode marked texts, which may start or end mid-word, as flagged IDs. Each distinct word is encoded once."""
        data, offsets = to_byte_buffer(marked_texts)
        is_boundary = np.concatenate([[True], data == ord(WORD_END)])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, indices = dictionary_encode(to_binary_array(data, boundaries))
        return concat_binary_groups(
            self._encode_words(words), indices, boundaries.searchsorted(offsets)
        )

    def join_all(self, leaves: Sequence[bytes]) -> np.ndarray:
        """Merge consecutive encoded leaves into one encoding with a pairwise tree reduction.

        Windows only grow large in repetitive text, where most pairs at a level are duplicates and are merged once.
        """
        while len(leaves) > 1:
            pairs = list(zip(leaves[::2], leaves[1::2]))
            merged = {
                pair: self._join(*(np.frombuffer(side, ID) for side in pair)).tobytes()
                for pair in set(pairs)
            }
            leaves = [*map(merged.get, pairs), *leaves[2 * len(pairs) :]]
        return np.frombuffer(leaves[0], ID)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode an expanding window around the boundary until its first and last tokens are unchanged.

        A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own
        text. Every adjacent pair in the result is also adjacent in ``left``, the window or ``right``.
        """
        lookback = lookahead = 1
        while True:
            start = max(0, len(left) - lookback)
            window = [*left[start:].tolist(), *right[:lookahead].tolist()]
            reencoded = self._merge_by_heap(
                [symbol for token in window for symbol in self._symbols(token)]
            )
            left_stable = start == 0 or reencoded[0] == window[0]
            right_stable = lookahead >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return np.concatenate(
                    [left[:start], np.array(reencoded, ID), right[lookahead:]]
                )
            lookback = lookback if left_stable else 2 * lookback
            lookahead = lookahead if right_stable else 2 * lookahead

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        starts = offsets[:-1]
        has_word_end = data[offsets[1:] - 1] == ord(WORD_END)
        lengths = np.diff(offsets) - has_word_end
        last_byte_offsets = offsets[1:][has_word_end] - 2
        ids = self._inner[data]
        ids[last_byte_offsets] = self._final[data[last_byte_offsets]]

        is_added_token = data[starts] == ord(ADDED_TOKEN)
        is_short = ~is_added_token & (np.diff(offsets) <= MIN_LEAF_BYTES)
        lengths[is_short] = self._merge_in_step(
            ids, starts[is_short], lengths[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            word = words[word_idx].as_py()
            if is_added_token[word_idx]:
                tokens = [int(word[1:-1]) | END_OF_WORD_FLAG]
            else:
                tokens = self.join_all(
                    self.encode(
                        pa.array(split_into_leaves(word, MIN_LEAF_BYTES))
                    ).to_pylist()
                )
            ids[starts[word_idx] : starts[word_idx] + len(tokens)] = tokens
            lengths[word_idx] = len(tokens)
        return to_binary_array(
            ids[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _merge_in_step(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply merges in place to the short words in ``ids`` and return their new lengths.

        Words of equal length are batched as a matrix. Each applies its best merge and moves to the next shorter batch.
        """
        max_length = lengths.max(initial=0)
        new_lengths = lengths.copy()
        active_words = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), ID)
        ranks = np.empty((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            symbols = ids[starts[new_words, None] + np.arange(length)]
            initial_ranks = np.full(symbols.shape, _NO_MERGE, np.uint32)
            initial_ranks[:, :-1] = self._ranks(symbols[:, :-1], symbols[:, 1:])
            active_words = np.concatenate([active_words, new_words])
            tokens = np.concatenate([tokens, symbols])
            ranks = np.concatenate([ranks, initial_ranks])

            best_columns = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(active_words)), best_columns] == _NO_MERGE
            ids[starts[active_words[is_done], None] + np.arange(length)] = tokens[
                is_done
            ]
            new_lengths[active_words[is_done]] = length
            active_words = active_words[~is_done]
            tokens, ranks = self._merge_at(
                tokens[~is_done], ranks[~is_done], best_columns[~is_done]
            )
        return new_lengths

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at ``columns`` with the next token and update the ranks of the two adjacent pairs."""
        num_rows, length = tokens.shape
        flat_idx = np.arange(num_rows) * length + columns
        tokens, ranks = tokens.ravel(), ranks.ravel()
        tokens[flat_idx + 1] = self._merged[ranks[flat_idx]] | (
            tokens[flat_idx + 1] & END_OF_WORD_FLAG
        )
        left_pair_idx = flat_idx[columns > 0] - 1
        right_pair_idx = flat_idx[columns < length - 2] + 1
        ranks[left_pair_idx] = self._ranks(
            tokens[left_pair_idx], tokens[left_pair_idx + 2]
        )
        ranks[right_pair_idx] = self._ranks(
            tokens[right_pair_idx], tokens[right_pair_idx + 1]
        )
        return np.delete(tokens, flat_idx).reshape(num_rows, length - 1), np.delete(
            ranks, flat_idx
        ).reshape(num_rows, length - 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | (right & _TOKEN_ID_MASK)
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply merges to a sequence of any length using a min-heap. Symbols consumed by a merge are set to None."""
        tokens: list[int | None] = [*symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))

        def get_rank(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]] & _TOKEN_ID_MASK
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = (
                    self._merged.item(rank) | tokens[right_pos] & END_OF_WORD_FLAG,
                    None,
                )
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    def _symbols(self, token: int) -> list[int]:
        """Recursively decompose a token into its single-byte tokens."""
        pair = self._pair_of.get(token & _TOKEN_ID_MASK)
        if pair is None:
            return [token]
        return self._symbols(pair >> 32) + self._symbols(
            pair & _TOKEN_ID_MASK | token & END_OF_WORD_FLAG
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    @cached_property
    def _pair_of(self) -> dict[int, int]:
        return dict(zip(self._merged.tolist(), self._pairs.tolist()))
