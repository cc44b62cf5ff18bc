"""Transducers that deobfuscate identifiers and track each character's offset in the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc

# Cyrillic and Greek letters and some punctuation, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX")),
    **dict(zip("αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopABEZHIKMNOPTYX")),
    **dict(zip("。｡−", "..-")),
}

# The digits from zero to nine in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Words for repeated digits, as in "double five".
REPEAT_WORDS = {"double": 2, "triple": 3}

# The bare word "at" is common in prose, so it only matches before an obfuscated domain with one of these TLDs.
COMMON_TLDS = (
    "com|org|net|edu|gov|info|biz|io|co|me|eu|us|uk|ca|au|de|ch|fr|es|nl|ru|cn|jp|br"
)

_DIGITS = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_OPEN = r" {0,3}[\[({<_] ?"
_CLOSE = r" ?[\])}>_] {0,3}"
_DOT = rf"(?:{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}| {{1,3}}(?:dot|punkt|punto) {{1,3}})"
_LABEL = "[a-z0-9-]{1,63}"


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites the single matched capture group of ``pattern``; the rest of the match is only context.

    Patterns use regex syntax supported by both Python and Arrow, so Arrow can prefilter the texts to rewrite.
    """

    pattern: str
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shift character offsets."""
        parts, edits, last_end, shift = [], [], 0, 0
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            replacement = self.rewrite(text[start:end])
            parts += [text[last_end:start], replacement]
            if len(replacement) != end - start:
                edits.append(
                    Edit(start + shift, start + shift + len(replacement), start, end)
                )
            last_end = end
            shift = shift + len(replacement) - (end - start)
        return "".join([*parts, text[last_end:]]), edits


class _AsciiForms(dict):
    """A ``str.translate`` table that maps each character to a single ASCII equivalent, or to itself if none exists."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        by_category = {"Nd": str(unicodedata.digit(character, 0)), "Pd": "-", "Zs": " "}
        normalized = by_category.get(
            unicodedata.category(character)
        ) or unicodedata.normalize("NFKC", character)
        normalized = HOMOGLYPHS.get(normalized, normalized)
        self[code_point] = (
            normalized if len(normalized) == 1 and normalized.isascii() else character
        )
        return self[code_point]


_ASCII_FORMS = _AsciiForms()

TRANSDUCERS = (
    # Decode HTML character references first, since they can encode any of the other obfuscations.
    Transducer(
        "(&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp|shy);)",
        html.unescape,
    ),
    # URL-encoded at signs, plus signs and dots.
    Transducer("(%(?:40|2[BbEe]))", unquote),
    # Soft hyphens, zero-width and direction marks, keycaps, variation selectors and the byte order mark.
    Transducer(
        "([\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\u20e3\ufe00-\ufe0f\ufeff]+)",
        lambda _: "",
    ),
    # Any character other than ASCII and accented Latin letters may be a homoglyph.
    Transducer("([^\\x00-\\x9fÀ-ɏ]+)", lambda matched: matched.translate(_ASCII_FORMS)),
    # Letters substituted for 0 and 1 within a number.
    Transducer(
        r"\b((?:[OolI]{1,3}[0-9]|[0-9]+[OolI])[0-9OolI]*)\b",
        lambda matched: matched.translate(str.maketrans("OolI", "0011")),
    ),
    Transducer(
        rf"(?i)\b({_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT})*)\b",
        lambda matched: "".join(
            _DIGITS[name] for name in re.findall(_DIGIT, matched.lower())
        ),
    ),
    Transducer(
        rf"(?i)\b((?:{'|'.join(REPEAT_WORDS)})[ -][0-9])",
        lambda matched: matched[-1] * REPEAT_WORDS[matched[:-2].lower()],
    ),
    Transducer(r"(?i)(\bplus ?)[0-9]", lambda _: "+"),
    Transducer(
        rf"(?i)({_OPEN}(?:at|arroba|arobase|@){_CLOSE})"
        rf"|( @ ){_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{0,8}}(?:\.|{_DOT})(?:{COMMON_TLDS})\b"
        rf"|( {{1,3}}(?:at|arroba) {{1,3}}){_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{0,8}}{_DOT}(?:{COMMON_TLDS})\b",
        lambda _: "@",
    ),
    Transducer(f"(?i)({_DOT})", lambda _: "."),
)


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of the texts that contain a match for ``pattern``."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def deobfuscate(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> dict[int, tuple[str, list[list[Edit]]]]:
    """Apply the transducers in order and return each changed text with its edit history, keyed by row index."""
    edit_histories: dict[int, list[list[Edit]]] = defaultdict(list)
    rewritten: dict[int, str] = {}
    for transducer in transducers:
        for row in {*find_matching_rows(texts, transducer.pattern), *rewritten}:
            before = rewritten[row] if row in rewritten else texts[row].as_py()
            after, edits = transducer.apply(before)
            if after != before:
                rewritten[row] = after
                edit_histories[row].append(edits)
    return {row: (text, edit_histories[row]) for row, text in rewritten.items()}


def get_source_span(
    edit_history: Sequence[Sequence[Edit]], start: int, end: int
) -> tuple[int, int]:
    """Map a span of the deobfuscated text back to its span in the source text."""
    for edits in reversed(edit_history):
        start = _map_position_to_source(edits, start)[0]
        end = _map_position_to_source(edits, end - 1)[1]
    return start, end


def _map_position_to_source(edits: Sequence[Edit], position: int) -> tuple[int, int]:
    num_prior_edits = bisect_right(edits, position, key=lambda edit: edit.start)
    if num_prior_edits:
        edit = edits[num_prior_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
