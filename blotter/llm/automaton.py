"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns must be ASCII and may use literals, character classes, groups, ``(?i:...)``, ``|`` and greedy quantifiers.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from blotter.llm.texts import BOUNDARY_BYTE

LANE_BYTES = 500
MAX_STATES = 100_000

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?i?:|\{\d*,\d*\}|\{\d+\}|.", re.DOTALL
)
_REPEAT = re.compile(r"\{(\d*)(,?)(\d*)\}")
_SHORT_REPEATS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_UNSUPPORTED = re.compile(r"[?*+^$]|\{.+|\\[AbBZ1-9]")


@dataclass(frozen=True)
class Automaton:
    """A DFA whose states are offsets of 256-entry rows in ``steps``; ``accepts`` flags matching patterns per row."""

    steps: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned speculatively in lockstep, each from the start state. Each
        lane is then rescanned from the previous lane's actual end state until it converges with the recorded states.
        """
        grid = (
            np.pad(data, (0, -len(data) % LANE_BYTES))
            .reshape(-1, LANE_BYTES)
            .T.astype(np.int32, order="C")
        )
        state = self.start
        for column in grid:
            state = self.steps.take(column + state, out=column, mode="clip")
        states = grid.T.ravel()[: len(data)]

        transitions = memoryview(self.steps)
        recorded = memoryview(states)
        text = memoryview(data)
        for pos in range(LANE_BYTES, len(text), LANE_BYTES):
            while pos < len(text) and recorded[pos] != (
                state := transitions[recorded[pos - 1] + text[pos]]
            ):
                recorded[pos] = state
                pos += 1
        return states

    def ends(self, text: memoryview, start: int) -> Iterator[int]:
        """Yield the end offsets of all matches of the first pattern that begin at ``start``, in ascending order."""
        transitions = memoryview(self.steps)
        accepts = memoryview(self.accepts)
        state = self.start
        for pos in range(start, len(text) + 1):
            if accepts[state >> 8, 0]:
                yield pos
            if (
                pos == len(text)
                or (state := transitions[state + text[pos]]) == self.dead
            ):
                return


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile patterns into one DFA. Set ``anywhere`` for unanchored matching and ``backwards`` for reversed input.

    No pattern matches the boundary byte. Raises ``ValueError`` for syntax that a DFA cannot express.
    """
    nfa = _GlushkovAutomaton(anywhere, backwards)
    accept_masks = [nfa.add(pattern) for pattern in patterns]
    byte_classes = list(dict.fromkeys(nfa.reading))
    subsets, table = _subset_construction(nfa.following, byte_classes)
    accepts = np.array(
        [
            [bool(subset & accept_mask) for accept_mask in accept_masks]
            for subset in subsets
        ]
    )

    state_map = _find_equivalent_states(table, accepts)
    representatives = np.unique(state_map, return_index=True)[1]
    transitions = state_map[table[representatives]][
        :, [byte_classes.index(mask) for mask in nfa.reading]
    ]
    dead = state_map[subsets.index(0)] if 0 in subsets else -1
    return Automaton(
        (transitions.ravel() << 8).astype(np.int32),
        accepts[representatives],
        int(state_map[0]) << 8,
        int(dead) << 8,
    )


def _subset_construction(
    follow_sets: Sequence[int], byte_classes: Sequence[int]
) -> tuple[list[int], np.ndarray]:
    """Return all reachable sets of NFA positions and the transition table, indexed by state and byte class."""
    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (follow_sets[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask for mask in byte_classes]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use + and a least length instead of long counts"
            )
    return subsets, np.array(table)


def _find_equivalent_states(table: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Return each state's equivalence class, using Moore's partition refinement algorithm."""
    block_ids = _factorize_rows(accepts)
    num_blocks = 0
    while num_blocks <= block_ids.max():
        block_ids, num_blocks = (
            _factorize_rows(np.column_stack([block_ids, block_ids[table]])),
            block_ids.max() + 1,
        )
    return block_ids


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    codes: dict[bytes, int] = {}
    return np.array([codes.setdefault(row.tobytes(), len(codes)) for row in matrix])


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _PatternFragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovAutomaton:
    """A Glushkov NFA with start position 0 and one position per pattern symbol. Position sets are bitmasks."""

    def __init__(self, anywhere: bool, backwards: bool) -> None:
        self.following = [int(anywhere)]
        self.reading = [int(anywhere)] * 256
        self._backwards = backwards

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        re.compile(pattern.encode("ascii"))
        fragment = self._choice(deque([*_TOKEN.findall(pattern), ")"]), re.NOFLAG)
        self.following[0] |= fragment.first
        return fragment.last | fragment.optional

    def _choice(self, tokens: deque[str], flags: re.RegexFlag) -> _PatternFragment:
        branches = [_PatternFragment()]
        while (token := tokens.popleft()) != ")":
            if token == "|":
                branches.append(_PatternFragment())
            else:
                branches[-1] = self._then(
                    branches[-1], self._repeated(token, tokens, flags)
                )
        return _PatternFragment(*(reduce(or_, values) for values in zip(*branches)))

    def _repeated(
        self, token: str, tokens: deque[str], flags: re.RegexFlag
    ) -> _PatternFragment:
        saved_tokens = tokens.copy()
        copies = [self._atom(token, tokens, flags)]
        if not (
            quantifier := _REPEAT.fullmatch(_SHORT_REPEATS.get(tokens[0], tokens[0]))
        ):
            return copies[0]
        tokens.popleft()
        min_count = int(quantifier[1] or 0)
        is_unbounded = bool(quantifier[2] and not quantifier[3])
        num_copies = (
            max(min_count, 1) if is_unbounded else int(quantifier[3] or min_count)
        )
        copies += [
            self._atom(token, saved_tokens.copy(), flags) for _ in range(num_copies - 1)
        ]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_count:num_copies]
        ]
        return reduce(
            self._then, copies[:min_count] + optional_copies, _PatternFragment()
        )

    def _atom(
        self, token: str, tokens: deque[str], flags: re.RegexFlag
    ) -> _PatternFragment:
        if token.startswith("("):
            return self._choice(tokens, re.IGNORECASE if token == "(?i:" else flags)
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(f"an automaton cannot express {token} here")
        position_bit = 1 << len(self.following)
        self.following.append(0)
        for match in re.findall(token.encode(), bytes(range(BOUNDARY_BYTE)), flags):
            self.reading[match[0]] |= position_bit
        return _PatternFragment(position_bit, position_bit, False)

    def _then(
        self, left: _PatternFragment, right: _PatternFragment
    ) -> _PatternFragment:
        if self._backwards:
            left, right = right, left
        for position in _iter_set_bits(left.last):
            self.following[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _PatternFragment(first, last, left.optional and right.optional)
