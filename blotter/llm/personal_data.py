"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.disguises import (
    TRANSDUCERS,
    Transducer,
    find_matching_rows,
    get_source_span,
    deobfuscate,
)
from blotter.llm.spans import redact
from blotter.llm.texts import sanitize_text, with_computed_columns

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(
    docs: DataFrame, text: str = "text", transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Add a ``spans`` column with ``(kind, start, end, disguised)`` for each PII match, sorted by kind and position.

    The original text is scanned first, then scanned again after the transducers normalize homoglyphs, spelled-out
    digits and spelled-out ``at`` and ``dot``. Matches found only in the second pass are flagged ``disguised``.
    Positions are always code point offsets into the source text, and ends are exclusive.

    Null or empty texts have no spans, and duplicate rows get identical spans. Empty input returns no rows, and an
    existing ``spans`` column is replaced. Runs without a shuffle, in time linear in the text length.
    """
    schema = (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return with_computed_columns(
        docs, sanitize_text(text), lambda texts: [spans_in(texts, transducers)], schema
    )


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    transducers: Sequence[Transducer] = TRANSDUCERS,
) -> DataFrame:
    """Replace the matches of ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Updates the ``length`` column if one is given. Nulls are preserved.
    """
    return redact(docs, lambda texts: spans_in(texts, transducers), text, length)


def spans_in(
    texts: pa.Array, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[list[tuple]]:
    """Return the PII spans of each text."""
    spans_by_row: list[dict[tuple, bool]] = [{} for _ in range(len(texts))]
    for row in find_matching_rows(texts, "[0-9@]"):
        spans_by_row[row] = dict.fromkeys(_find_identifiers(texts[row].as_py()), False)
    for row, (normalized_text, offset_maps) in deobfuscate(texts, transducers).items():
        for kind, start, end in _find_identifiers(normalized_text):
            spans_by_row[row].setdefault(
                (kind, *get_source_span(offset_maps, start, end)), True
            )
    return [
        [
            (*span, row_spans[span])
            for span in sorted(
                row_spans, key=lambda span: (KINDS.index(span[0]), span[1:])
            )
        ]
        for row_spans in spans_by_row
    ]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not rescanned."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find email addresses by expanding from each ``@``, since a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
