"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser and converted to an epsilon-free position (Glushkov) NFA.
Subset construction turns the NFA into a DFA, and partition refinement merges equivalent states.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np

from fitloom.operators.batches import register_pickle_by_value

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts concatenated for a single scan.
SEPARATOR = 0xFF
TEXT_BYTES = frozenset(range(SEPARATOR))
CATEGORY_ESCAPES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}

MAX_PATTERNS = 64
MAX_STATES = 50_000
# A scan splits its input into lanes of this many bytes and advances all lanes in each vectorised step.
LANE_BYTES = 255
MIN_LANES = 16


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA with start state 0. Bit ``p`` of ``accepts[state]`` is set if pattern ``p`` matched."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[int], list[int]]:
        """The transition table and the accepted and reachable pattern bitmasks, as lists for per-byte loops."""
        reachable, previous = self.accepts, None
        while not np.array_equal(reachable, previous):
            reachable, previous = (
                reachable | np.bitwise_or.reduce(reachable[self.transitions], axis=1),
                reachable,
            )
        return self.transitions.tolist(), self.accepts.tolist(), reachable.tolist()

    def longest_match(self, data: bytes, start: int, pattern_id: int) -> int:
        """Return the end offset of the pattern's longest match at ``start``, or ``start`` if there is no match."""
        transitions, accepted, reachable = self._as_lists
        state = 0
        end = start
        pattern_mask = 1 << pattern_id
        for offset in range(start, len(data)):
            state = transitions[state][self.byte_classes[data[offset]]]
            if accepted[state] & pattern_mask:
                end = offset + 1
            elif not reachable[state] & pattern_mask:
                break
        return end

    def scan(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        Each lane first runs speculatively from the start state. Its actual initial state is then propagated until it
        converges with the speculative run, which for a search automaton takes only a few bytes outside a match.
        """
        padded = data + bytes([SEPARATOR]) * (LANE_BYTES - len(data) % LANE_BYTES)
        classes = np.frombuffer(padded.translate(self.byte_classes), np.uint8)
        flat_transitions = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        classes_by_step = np.ascontiguousarray(classes.reshape(-1, LANE_BYTES).T)
        states_by_step = np.empty(classes_by_step.shape, flat_transitions.dtype)
        lane_states = 0
        for step, step_classes in enumerate(classes_by_step):
            lane_states = states_by_step[step] = flat_transitions.take(
                lane_states * n_classes + step_classes
            )
        states = states_by_step.T.ravel()

        offsets = np.arange(LANE_BYTES, len(states), LANE_BYTES)
        for _ in range(LANE_BYTES - 1):
            if len(offsets) < MIN_LANES:
                break
            corrected = flat_transitions.take(
                states[offsets - 1] * n_classes + classes[offsets]
            )
            changed = corrected != states[offsets]
            states[offsets] = corrected
            offsets = offsets[changed] + 1
        self._carry_on(memoryview(states), memoryview(classes), offsets.tolist())
        return states[: len(data)]

    def _carry_on(
        self, states: memoryview, classes: memoryview, offsets: Iterable[int]
    ) -> None:
        """Correct ``states`` in place from each ascending offset. The trailing separator guarantees termination."""
        transitions = self._as_lists[0]
        for offset in offsets:
            while (state := transitions[states[offset - 1]][classes[offset]]) != states[
                offset
            ]:
                states[offset] = state
                offset += 1


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that scans forwards and accepts at every possible match end."""
    return _build_dfa(_PositionAutomaton(patterns, backwards=False), restart=False)


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans backwards and accepts at every match start."""
    return _build_dfa(_PositionAutomaton(patterns, backwards=True), restart=True)


class _Fragment(NamedTuple):
    """An NFA fragment: whether it matches the empty string, and its sets of first and last positions."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _PositionAutomaton:
    """A Glushkov NFA. For each position, ``reads`` holds the bytes it matches and ``follows`` its follow set."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(
                f"an automaton holds at most {MAX_PATTERNS} patterns, not {len(patterns)}"
            )
        self.backwards = backwards
        self.reads: list[frozenset[int]] = [frozenset()]
        self.follows: list[set[int]] = [set()]
        trees = [regex_parser.parse(pattern.encode()) for pattern in patterns]
        self.wholes = [
            self._sequence(tree, bool(tree.state.flags & re.IGNORECASE))
            for tree in trees
        ]
        self.follows[0].update(*(root.first for root in self.wholes))

    def _sequence(self, nodes: Sequence, ignore_case: bool) -> _Fragment:
        fragment = _Fragment()
        for opcode, operand in reversed(nodes) if self.backwards else nodes:
            fragment = self._joined(
                fragment, self._node(opcode.name, operand, ignore_case)
            )
        return fragment

    def _joined(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in head.last:
            self.follows[position] |= tail.first
        first = head.first | tail.first if head.optional else head.first
        return _Fragment(
            head.optional and tail.optional,
            first,
            tail.last | head.last if tail.optional else tail.last,
        )

    def _node(self, opcode: str, operand, ignore_case: bool) -> _Fragment:
        if opcode == "SUBPATTERN":
            _, flags_on, flags_off, body = operand
            return self._sequence(
                body,
                bool(ignore_case or flags_on & re.IGNORECASE)
                and not flags_off & re.IGNORECASE,
            )
        if opcode == "BRANCH":
            optional, first, last = zip(
                *(self._sequence(branch, ignore_case) for branch in operand[1])
            )
            return _Fragment(
                any(optional), frozenset().union(*first), frozenset().union(*last)
            )
        if opcode == "MAX_REPEAT":
            return self._repeat(*operand, ignore_case)
        position = frozenset([len(self.reads)])
        self.reads.append(_matching_bytes(opcode, operand, ignore_case))
        self.follows.append(set())
        return _Fragment(False, position, position)

    def _repeat(
        self, min_count: int, max_count: int, nodes: Sequence, ignore_case: bool
    ) -> _Fragment:
        unbounded = max_count == regex_parser.MAXREPEAT
        fragment = repetition = _Fragment()
        for i in range(max(min_count, 1) if unbounded else max_count):
            repetition = self._sequence(nodes, ignore_case)
            fragment = self._joined(
                fragment,
                repetition._replace(optional=repetition.optional or i >= min_count),
            )
        if unbounded:
            self._joined(repetition, repetition)
        return fragment


def _matching_bytes(opcode: str, operand, ignore_case: bool) -> frozenset[int]:
    """Return the bytes matched by a literal, a dot or a character class."""
    if opcode in ("LITERAL", "RANGE"):
        low, high = operand if opcode == "RANGE" else (operand, operand)
        byte_range = bytes(range(low, high + 1))
        return TEXT_BYTES & frozenset(
            byte_range + byte_range.swapcase() if ignore_case else byte_range
        )
    if opcode in ("ANY", "NOT_LITERAL"):
        return TEXT_BYTES - _matching_bytes(
            "LITERAL", ord("\n") if opcode == "ANY" else operand, ignore_case
        )
    if opcode == "CATEGORY":
        members = frozenset(
            b"".join(
                re.findall(
                    CATEGORY_ESCAPES[operand.name.split("_")[-1]], bytes(TEXT_BYTES)
                )
            )
        )
        return TEXT_BYTES - members if "_NOT_" in operand.name else members
    if opcode == "IN":
        byte_sets = [
            _matching_bytes(op.name, value, ignore_case)
            for op, value in operand
            if op.name != "NEGATE"
        ]
        return (
            TEXT_BYTES.difference(*byte_sets)
            if len(byte_sets) < len(operand)
            else frozenset().union(*byte_sets)
        )
    raise ValueError(
        f"patterns may hold literals, classes, groups, alternatives and greedy repeats, but no {opcode}"
    )


def _build_dfa(nfa: _PositionAutomaton, restart: bool) -> Automaton:
    """Build a DFA by subset construction over byte equivalence classes, then minimise it."""
    positions_by_byte = [
        frozenset(p for p, byte_set in enumerate(nfa.reads) if b in byte_set)
        for b in range(256)
    ]
    classes = list(dict.fromkeys(positions_by_byte))
    start = frozenset([0])
    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        follow_set = frozenset().union(*(nfa.follows[position] for position in subset))
        targets = [
            (follow_set & positions) | start if restart else follow_set & positions
            for positions in classes
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use '+' and a minimum length for counts"
            )
    accepts = [
        sum(1 << p for p, root in enumerate(nfa.wholes) if root.last & subset)
        for subset in subsets
    ]
    minimised = _minimise(np.array(transitions), np.array(accepts, np.uint64))
    return Automaton(bytes(map(classes.index, positions_by_byte)), *minimised)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA: group states by accepted patterns, then refine the groups by their transitions until stable."""
    n_groups = 0
    _, representatives, group_ids = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    while len(representatives) > n_groups:
        n_groups = len(representatives)
        signatures = np.column_stack([group_ids, group_ids[transitions]])
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    states = np.sort(representatives)
    return (
        np.searchsorted(states, representatives[group_ids[transitions[states]]]).astype(
            np.int32
        ),
        accepts[states],
    )


register_pickle_by_value(__name__)
