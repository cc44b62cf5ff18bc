"""Detect and redact secrets, with all rules compiled into one single-pass automaton."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.automaton import compile_patterns
from blotter.llm.spans import redact
from blotter.llm.texts import concat_texts, sanitize_text, with_computed_columns


@dataclass(frozen=True)
class Rule:
    """A rule matching a secret ``value`` of at least ``min_bytes`` after the non-secret prefix ``lead``."""

    kind: str
    value: str
    min_bytes: int = 1
    lead: str = ""


GENERIC_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)

_KEY_LABEL_PATTERN = "[A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"

# Encrypted PEM keys and OpenPGP keys have these headers between the BEGIN line and the body.
_KEY_HEADERS_PATTERN = r"(\s+(Proc-Type|DEK-Info|Version|Comment): [ -~]*)*"

# Documented formats of widely used tokens and keys.
FORMAT_RULES = (
    Rule("github", "(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("gitlab", "glpat-[A-Za-z0-9_-]+", 26),
    Rule("slack", "xox[abprs]-[A-Za-z0-9_-]+", 24),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9_]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", "[A-Za-z0-9+/_.=-]+", 20, lead="Bearer +"),
    Rule("url_password", r"[^\s/@]+@", 4, lead=r"://[^\s/@:]+:"),
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL_PATTERN}{_KEY_HEADERS_PATTERN}[A-Za-z0-9+/=\\\s]+(-----END {_KEY_LABEL_PATTERN})?",
        64,
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``spans`` column with each secret's ``(kind, start, end, value_start)``, ordered by start, then rule.

    Each rule yields non-overlapping, leftmost-longest matches. A match whose value is too short is dropped and not
    retried. Offsets are in code points, and end offsets are exclusive.

    Null or empty texts have no spans, and duplicate rows get identical spans. Empty input returns no rows, and an
    existing ``spans`` column is replaced. No shuffle is required, and the time per byte does not grow with the
    number of rules or the text length.
    """
    scanner = _get_scanner(tuple(rules))
    schema = (
        "spans array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_computed_columns(
        docs, sanitize_text(text_col), lambda texts: [scanner.spans_in(texts)], schema
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    length: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Mask values found by ``find_secrets`` (e.g. ``[HEX]``) and update the ``length`` column, preserving nulls."""
    scanner = _get_scanner(tuple(rules))

    def find_value_spans(texts: pa.Array) -> list[list[tuple]]:
        return [
            [(kind, start, end) for kind, _, end, start in spans]
            for spans in scanner.spans_in(texts)
        ]

    return redact(docs, find_value_spans, text_col, length)


class SecretScanner:
    """Scans texts for secrets using compiled rules.

    The combined automaton scans backwards, so its state at each byte identifies the rules with a match starting
    there. Only matched bytes are rescanned, to find where the prefix and the value end.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        patterns = [f"({rule.lead})({rule.value})" for rule in rules]
        self.combined = compile_patterns(patterns, anywhere=True, backwards=True)
        self._parts = [
            (compile_patterns([rule.lead]), compile_patterns([rule.value]))
            for rule in rules
        ]
        if self.combined.accepts[self.combined.start >> 8].any():
            raise ValueError("a rule must not match the empty text")

    def spans_in(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the secret spans found in each text."""
        data, text_starts = concat_texts(texts)
        states = (self.combined.states(data[::-1].copy()) >> 8)[::-1]
        match_starts = np.flatnonzero(self.combined.accepts.any(axis=1).take(states))
        matches = [
            match
            for rule_idx, is_start in enumerate(
                self.combined.accepts[states[match_starts]].T
            )
            for match in self._matches(
                rule_idx, memoryview(data), match_starts[is_start]
            )
        ]

        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
        for start, rule_idx, end, value_start in sorted(matches):
            row = text_starts.searchsorted(start, "right") - 1
            byte_offsets = np.array([text_starts[row], start, end, value_start])
            char_offsets = byte_offsets - continuation_offsets.searchsorted(
                byte_offsets
            )
            spans[row].append(
                (
                    self.rules[rule_idx].kind,
                    *(char_offsets[1:] - char_offsets[0]).tolist(),
                )
            )
        return spans

    def _matches(
        self, rule_idx: int, text: memoryview, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        prefix_automaton, value_automaton = self._parts[rule_idx]
        end = 0
        while (next_idx := starts.searchsorted(end)) < len(starts):
            start = int(starts[next_idx])
            for value_start in reversed(list(prefix_automaton.ends(text, start))):
                if end := max(value_automaton.ends(text, value_start), default=0):
                    break
            if end - value_start >= self.rules[rule_idx].min_bytes:
                yield start, rule_idx, end, value_start


@functools.cache
def _get_scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)
