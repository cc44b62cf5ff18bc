"""Text normalization and pre-tokenization, the steps a byte-level tokenizer runs before applying merges.

A *marked* text is a byte string in which every word is followed by ``WORD_END``. An added token is represented as
a word made of ``ADDED_TOKEN`` and its decimal ID. Neither sentinel byte occurs in valid UTF-8.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    dictionary_encode,
    lengths_to_offsets,
)
from blotter.llm.texts import split_words

WORD_END, ADDED_TOKEN = b"\xff", b"\xfe"
_ADDED_TOKEN_BYTES = 12
MIN_LEAF_BYTES = 4 * _ADDED_TOKEN_BYTES

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_TO_CHAR = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_TO_CHAR)
}

# Pipeline steps for tokenizers that lowercase text and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# NFC-invariant Latin, Cyrillic, punctuation and Han whose case and category are stable across Unicode versions.
FAST_PATH_CHARACTERS = "!-~¡-įı-ſЀ-џ‐-‧一-龥"


def token_bytes(token: str) -> bytes:
    """Convert a byte-level token to the raw bytes it represents."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def split_into_leaves(marked_text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively split a marked text into leaves of at most ``leaf_bytes``, ignoring word boundaries."""
    if len(marked_text) <= leaf_bytes:
        return [marked_text]
    # Runs of one character merge into power-of-two lengths, so splitting at a power of two rarely breaks a token.
    split_pos = 1 << round(math.log2(len(marked_text) / 2))
    if (
        added_token_pos := marked_text.rfind(
            ADDED_TOKEN, split_pos - _ADDED_TOKEN_BYTES, split_pos
        )
    ) >= 0:
        split_pos = added_token_pos
    elif marked_text.startswith(WORD_END, split_pos):
        split_pos += 1
    return split_into_leaves(marked_text[:split_pos], leaf_bytes) + split_into_leaves(
        marked_text[split_pos:], leaf_bytes
    )


class WordMarker:
    """Marks word boundaries using a tokenizer's added tokens, normalizer and pre-tokenizer."""

    def __init__(self, definition: Mapping) -> None:
        normalizers = _steps(definition["normalizer"], "normalizers")
        steps = normalizers + _steps(definition["pre_tokenizer"], "pretokenizers")
        if not steps or steps[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level tokenizers are supported")
        for token in definition["added_tokens"]:
            if (
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or (token["normalized"] and normalizers)
            ):
                raise ValueError(
                    f"the added token {token['content']} depends on its surroundings"
                )

        self._drops_spaces = steps == _LOWER_CASE_STEPS
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._steps = Tokenizer.from_str(
            json.dumps({**definition, "added_tokens": [], "model": empty_model})
        )

    def distinct_parts(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct marked segments of whole words, with indices and offsets for ``concat_binary_groups``."""
        if not self._drops_spaces:
            segments, indices = dictionary_encode(texts)
            return self._mark_any(segments), indices, np.arange(len(texts) + 1)
        words, word_counts = split_words(texts)
        segments, indices = dictionary_encode(words)
        needs_fallback = pc.match_substring_regex(
            segments, f"[^{FAST_PATH_CHARACTERS}]|{self._added_pattern}"
        )
        marked = pc.replace_with_mask(
            _mark_fast_path(segments),
            needs_fallback,
            self._mark_any(segments.filter(needs_fallback)),
        )
        return marked, indices, lengths_to_offsets(word_counts)

    def _mark_any(self, texts: pa.Array) -> pa.Array:
        marked = [
            WORD_END.join([*self._words(text), b""]) for text in texts.to_pylist()
        ]
        return pa.array(marked, pa.large_binary())

    def _words(self, text: str) -> Iterator[bytes]:
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        for segment in re.split(f"({self._added_pattern})", text):
            if segment in self._added:
                yield ADDED_TOKEN + str(self._added[segment]).encode()
            elif segment:
                normalized = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                yield from (
                    token_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _mark_fast_path(segments: pa.Array) -> pa.Array:
    """Run the lowercasing pipeline in Arrow, which is much faster but only valid for ``FAST_PATH_CHARACTERS``."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(segments), _WORD_PATTERN, r"\0 ")
    )
    return to_binary_array(
        np.where(data == ord(" "), np.uint8(ord(WORD_END)), data), offsets
    )


def _steps(component: Mapping | None, steps_key: str) -> list[Mapping]:
    return [] if component is None else component.get(steps_key, [component])
