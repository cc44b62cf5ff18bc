"""Token counts for a unigram tokenizer, computed without materializing the tokens."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from blotter.llm.texts import sanitize_text, with_computed_columns

# An out-of-vocabulary character scores this much below the least likely piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

# Each task caches token counts per word, and clears the cache once its words exceed this many characters.
REMEMBERED_CHARACTERS = 6_000_000

_WORD = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")


def count_tokens(docs_df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the most likely segmentation, excluding BOS and EOS tokens.

    The vocabulary, scores and normalizer come from the SentencePiece ``model_file``. Scores are summed in double
    precision, and ties go to the path with the longest last piece. Out-of-vocabulary characters count as one token
    per byte if the model has byte fallback, and otherwise as one token per run. If the model was not trained as a
    unigram model, the unigram algorithm is still applied to its vocabulary.

    Null and empty texts have zero tokens, and duplicate rows get the same count. Empty input returns no rows, and an
    existing ``n_tokens`` column is replaced. No shuffle is needed, and the search state is bounded by the length of
    the longest piece, regardless of text length.
    """
    counter = PieceCounter(Path(model_file).read_bytes())
    return with_computed_columns(
        docs_df,
        sanitize_text(text),
        lambda texts: [counter.count_all(texts)],
        "n_tokens long",
    )


class PieceCounter:
    """Token counter that is serialized as the model bytes and builds its automaton lazily in each task."""

    def __init__(self, model: bytes) -> None:
        self._model = model

    def count_all(self, texts: pa.Array) -> list[int]:
        """Return the token count for each text."""
        return [self._lattice.count_text(text) for text in texts.to_pylist()]

    @cached_property
    def _lattice(self) -> _Lattice:
        return _Lattice(SentencePieceProcessor(model_proto=self._model))


class _Lattice(dict):
    """Cache that maps each word to its piece count, computed on first access."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        piece_ids = list(range(len(model)))
        is_byte = model.is_byte(piece_ids)
        reserved_flags = map(
            any,
            zip(
                is_byte,
                model.is_control(piece_ids),
                model.is_unknown(piece_ids),
                model.is_unused(piece_ids),
            ),
        )
        pieces = zip(
            model.id_to_piece(piece_ids), model.get_score(piece_ids), reserved_flags
        )
        scores = {
            piece: score for piece, score, is_reserved in pieces if not is_reserved
        }
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()

        self._normalize = model.normalize
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = any(is_byte)
        self._span = max(map(len, scores)) + 1
        # If every segmentation splits at word boundaries, words can be counted independently.
        self._by_words = "▁" in scores and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )
        self._remembered = 0

    def count_text(self, text: str) -> int:
        normalized = self._normalize(text)
        return (
            sum(map(self.__getitem__, _WORD.findall(normalized)))
            if self._by_words
            else self._count(normalized)
        )

    def __missing__(self, word: str) -> int:
        if self._remembered > REMEMBERED_CHARACTERS:
            self.clear()
            self._remembered = 0
        self._remembered += len(word)
        count = self[word] = self._count(word)
        return count

    def _count(self, word: str) -> int:
        """Count pieces by Viterbi search over a ring buffer. Matches are ordered by end position, longest first."""
        buffer_size = self._span
        scores = [0.0] * buffer_size
        counts = [0] * buffer_size
        ends_unknown = [False] * buffer_size
        matches = (
            self._matcher.iter(word)
            if self._alphabet.issuperset(word)
            else self._with_unknowns(word)
        )
        current_end, slot, best_score = -1, 0, 0.0
        for match_end, (length, score) in matches:
            if match_end != current_end:
                current_end = match_end
                slot = match_end % buffer_size
                best_score = -math.inf
            prev_slot = slot - length
            if scores[prev_slot] + score > best_score:
                best_score = scores[slot] = scores[prev_slot] + score
                ends_unknown[slot] = is_unknown = score == self._unknown_score
                if not is_unknown:
                    counts[slot] = counts[prev_slot] + 1
                elif self._has_bytes:
                    counts[slot] = counts[prev_slot] + len(word[match_end].encode())
                else:
                    counts[slot] = counts[prev_slot] + (not ends_unknown[prev_slot])
        return counts[slot]

    def _with_unknowns(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        unknown_piece = (1, self._unknown_score)
        unknown_matches = (
            (position, unknown_piece)
            for position, char in enumerate(word)
            if char not in self._alphabet
        )
        return heapq.merge(
            self._matcher.iter(word), unknown_matches, key=lambda match: match[0]
        )
