"""Compile multiple byte-level regular expressions into a single minimal DFA.

Patterns are parsed with Python's regex parser. Literals, character classes, groups, alternation,
greedy quantifiers and the ``i`` and ``s`` flags are supported. Anchors, lookarounds and
backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _parser as syntax

import numpy as np

from slipwatch.llm.texts import SEPARATOR_BYTE

# Fail fast on state explosion, which large counted repeats in multiple patterns can cause.
_MAX_STATES = 30_000

_LANES = 4096
_MIN_LANE_LENGTH = 64

_TEXT_BYTES = frozenset(range(256)) - {SEPARATOR_BYTE}
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A table-driven deterministic finite automaton (DFA) with start state 0.

    Attributes:
        symbols: Maps each byte to a symbol. Bytes that are equivalent in all patterns share one.
        transitions: The next state, indexed by state and symbol.
        accepts: Whether a state is accepting, indexed by state and pattern.
    """

    symbols: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def anchored(cls, patterns: Sequence[str]) -> Automaton:
        """Build a forward DFA that accepts at the end of each match anchored at the scan start."""
        return _nfa_to_dfa(_Nfa(patterns, backwards=False), restart=False).minimised()

    @classmethod
    def searching_backwards(cls, patterns: Sequence[str]) -> Automaton:
        """Build an unanchored DFA over reversed input that accepts at the start of each match."""
        return _nfa_to_dfa(_Nfa(patterns, backwards=True), restart=True).minimised()

    def minimised(self) -> Automaton:
        """Merge equivalent states using Moore's partition refinement."""
        blocks = _factorize_rows(self.accepts)
        while True:
            refined = _factorize_rows(
                np.column_stack([blocks, blocks[self.transitions]])
            )
            if refined.max() == blocks.max():
                _, reps = np.unique(blocks, return_index=True)
                return Automaton(
                    self.symbols, blocks[self.transitions[reps]], self.accepts[reps]
                )
            blocks = refined

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run speculatively in lockstep from the start state. Each
        lane's leading states are then recomputed until they converge with the speculative ones.
        """
        table = self.transitions.ravel()
        n_symbols = self.transitions.shape[1]
        stride = max(len(data) // _LANES, _MIN_LANE_LENGTH) | 1
        symbols = np.frombuffer(
            data.translate(self.symbols) + bytes(-len(data) % stride), np.uint8
        )
        lanes = symbols.reshape(-1, stride).T.copy()
        speculative = np.empty(lanes.shape, np.int16)
        state = np.zeros(lanes.shape[1], np.int64)
        for step, column in enumerate(lanes):
            speculative[step] = state = table.take(state * n_symbols + column)
        states = speculative.T.ravel()[: len(data)]
        positions = np.arange(stride, len(data), stride)
        while len(positions):
            corrected = self.transitions[states[positions - 1], symbols[positions]]
            changed = (corrected != states[positions]) & (positions + 1 < len(data))
            states[positions] = corrected
            positions = positions[changed] + 1
        return states

    def longest_match(
        self, data: bytes, start: int, pattern_index: int
    ) -> tuple[int, int]:
        """Return the end offset and final state of the pattern's longest match from ``start``."""
        transitions, accepts, live = self._as_lists
        state, last_match = 0, (start, 0)
        for pos in range(start, len(data)):
            state = transitions[state][self.symbols[data[pos]]]
            if accepts[state][pattern_index]:
                last_match = pos + 1, state
            elif not live[state][pattern_index]:
                break
        return last_match

    @cached_property
    def _as_lists(self) -> tuple[list, list, list]:
        """Transition, accept and live-state tables as Python lists. Live states can still match."""
        live = self.accepts
        while ((expanded := live | live[self.transitions].any(axis=1)) != live).any():
            live = expanded
        return self.transitions.tolist(), self.accepts.tolist(), live.tolist()


class _Nfa:
    """A Thompson NFA. A state either consumes one byte or follows epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.jumps: list[list[int]] = []
        self._backwards = backwards
        self.finals = [self._state() for _ in patterns]
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.start = self.closure(
            self._sequence(tree, tree.state.flags, final)
            for tree, final in zip(trees, self.finals, strict=True)
        )
        if not self.start.isdisjoint(self.finals):
            raise ValueError("a pattern must not match the empty text")

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and final states in the epsilon closure of ``states``."""
        seen, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in seen:
                seen.add(state)
                stack += self.jumps[state]
        return frozenset(state for state in seen if not self.jumps[state])

    def _state(self, *epsilon_targets: int) -> int:
        self.jumps.append(list(epsilon_targets))
        return len(self.jumps) - 1

    def _sequence(self, nodes: Sequence, flags: int, next_state: int) -> int:
        """Compile ``nodes`` to a fragment leading to ``next_state`` and return its entry state."""
        for node in nodes if self._backwards else reversed(nodes):
            next_state = self._node(node, flags, next_state)
        return next_state

    def _node(self, node: tuple, flags: int, next_state: int) -> int:
        match node:
            case syntax.SUBPATTERN, (_, add_flags, del_flags, body):
                return self._sequence(
                    body, (flags | add_flags) & ~del_flags, next_state
                )
            case syntax.BRANCH, (_, branches):
                return self._state(
                    *(self._sequence(body, flags, next_state) for body in branches)
                )
            case syntax.MAX_REPEAT, (min_repeats, max_repeats, body):
                entry = self._state(next_state)
                if max_repeats == syntax.MAXREPEAT:
                    self.jumps[entry].append(self._sequence(body, flags, entry))
                else:
                    for _ in range(max_repeats - min_repeats):
                        entry = self._state(
                            next_state, self._sequence(body, flags, entry)
                        )
                for _ in range(min_repeats):
                    entry = self._sequence(body, flags, entry)
                return entry
        state = self._state()
        self.reads[state] = _get_matching_bytes(node, flags) & _TEXT_BYTES, next_state
        return state


def _get_matching_bytes(node: tuple, flags: int) -> frozenset[int]:
    match node:
        case syntax.LITERAL, byte:
            return _get_matching_bytes((syntax.RANGE, (byte, byte)), flags)
        case syntax.RANGE, (low, high):
            chars = bytes(range(low, high + 1))
            return frozenset(
                chars + chars.swapcase() if flags & re.IGNORECASE else chars
            )
        case syntax.NOT_LITERAL, byte:
            return _TEXT_BYTES - _get_matching_bytes((syntax.LITERAL, byte), flags)
        case syntax.ANY, _:
            return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - set(b"\n")
        case syntax.CATEGORY, category:
            return frozenset(
                b"".join(re.findall(_CATEGORIES[category], bytes(range(256))))
            )
        case syntax.IN, [(syntax.NEGATE, _), *members]:
            return _TEXT_BYTES - _get_matching_bytes((syntax.IN, members), flags)
        case syntax.IN, members:
            return frozenset().union(
                *(_get_matching_bytes(member, flags) for member in members)
            )
    raise ValueError(f"a finite automaton has no place for {node[0]}")


def _nfa_to_dfa(nfa: _Nfa, restart: bool) -> Automaton:
    """Build a DFA by subset construction. If ``restart`` is set, matches can start at any byte."""
    charsets = list(dict.fromkeys(allowed for allowed, _ in nfa.reads.values()))
    symbols = _factorize_rows(
        np.array([[byte in cs for cs in charsets] for byte in range(256)])
    )
    symbols_by_charset = {cs: set(symbols[list(cs)].tolist()) for cs in charsets}
    successors = {
        state: nfa.closure([next_state]) for state, (_, next_state) in nfa.reads.items()
    }

    subsets = [nfa.start]
    state_ids = {nfa.start: 0}
    transitions = []
    for subset in subsets:
        reachable = [
            set(nfa.start if restart else ()) for _ in range(symbols.max() + 1)
        ]
        for state in subset & nfa.reads.keys():
            for symbol in symbols_by_charset[nfa.reads[state][0]]:
                reachable[symbol] |= successors[state]
        targets = [frozenset(states) for states in reachable]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"the patterns need over {_MAX_STATES} states; count fewer repeats"
            )
    accepts = np.array(
        [[final in subset for final in nfa.finals] for subset in subsets], bool
    )
    return Automaton(bytes(symbols.tolist()), np.array(transitions), accepts)


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct row, in order of first occurrence."""
    codes: dict[bytes, int] = {}
    return np.array([codes.setdefault(row.tobytes(), len(codes)) for row in rows])
