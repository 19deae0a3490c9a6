"""One deterministic automaton for many byte patterns.

Each pattern is parsed into a non-deterministic automaton; subset
construction joins them, and partition refinement merges equal states. The
result is one flat transition array, so that a scan makes one look-up per
byte however many patterns there are.

Patterns use literals, ``\\`` escapes, classes ``[a-z_]``, groups ``( )``,
alternatives ``|`` and the quantifiers ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Patterns:
    """States of a non-deterministic automaton under construction."""

    def __init__(self):
        self.jumps: list[list[int]] = []                    # moves without a byte
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self, jumps=(), move=None) -> int:
        self.jumps.append(list(jumps))
        self.moves.append(move)
        return len(self.jumps) - 1

    def add(self, pattern: str, ignore_case: bool) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, ignore_case
        start, end = self._alternatives()
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        return start, end

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _alternatives(self) -> tuple[int, int]:
        parts = [self._sequence()]
        while self._peek() == "|":
            self._take()
            parts.append(self._sequence())
        end = self.state()
        for _, last in parts:
            self.jumps[last].append(end)
        return self.state(first for first, _ in parts), end

    def _sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self._peek() not in ("", "|", ")"):
            began = self.at
            first, last = self._atom()
            low, high = self._quantifier()
            stop = self.at
            for k in range(max(low, high or 1)):
                if k:  # each repetition is a new copy of the atom
                    self.at = began
                    first, last = self._atom()
                self.jumps[end].append(first)
                if k >= low:
                    self.jumps[end].append(last)
                end = last
                if high is None and k >= low - 1:
                    self.jumps[last].append(first)
            self.at = stop
            following = self.state()
            self.jumps[end].append(following)
            end = following
        return start, end

    def _quantifier(self) -> tuple[int, int | None]:
        simple = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        if self._peek() in simple:
            return simple[self._take()]
        if self._peek() != "{":
            return 1, 1
        close = self.text.index("}", self.at)
        low, comma, high = self.text[self.at + 1:close].partition(",")
        self.at = close + 1
        return int(low), int(high) if high else (None if comma else int(low))

    def _atom(self) -> tuple[int, int]:
        char = self._take()
        if char == "(":
            inner = self._alternatives()
            self._take()
            return inner
        accepted = self._class() if char == "[" else {ord(self._take() if char == "\\" else char)}
        if self.fold:
            accepted |= {ord(s) for b in accepted for s in (chr(b).lower(), chr(b).upper()) if b < 128}
        end = self.state()
        return self.state(move=(frozenset(accepted), end)), end

    def _class(self) -> set[int]:
        found: set[int] = set()
        while self._peek() != "]":
            low = ord(self._take())
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self._take()
                found.update(range(low, ord(self._take()) + 1))
            else:
                found.add(low)
        self._take()
        return found

    def closure(self, states) -> frozenset[int]:
        """``states`` and all that can be reached without a byte."""
        found, ahead = set(states), list(states)
        while ahead:
            for state in self.jumps[ahead.pop()]:
                if state not in found:
                    found.add(state)
                    ahead.append(state)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``moves[state * 256 + byte]`` is the next state times 256.

    State 0 means that no pattern has begun. States from ``accepting`` on
    end a match; ``found[state]`` has a bit for each pattern that does.
    """

    moves: list[int]
    accepting: int
    found: list[int]

    def tester(self):
        """A function that tells whether a text has any match.

        Its states are arrays that hold the next state itself, and nothing
        after a match, which is the fastest loop that Python has.
        """
        states = [[None] * 256 for _ in range(self.accepting >> 8)]
        for number, state in enumerate(states):
            for byte, to in enumerate(self.moves[number * 256:number * 256 + 256]):
                if to < self.accepting:
                    state[byte] = states[to >> 8]

        def matches(data: bytes) -> bool:
            state = states[0]
            try:
                for byte in data:
                    state = state[byte]
            except TypeError:  # a match ended before this byte
                return True
            return state is None

        return matches


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """The automaton that finds any of ``(pattern, ignore case)`` anywhere in a text."""
    nfa = _Patterns()
    ends, starts = {}, []
    for number, (pattern, ignore_case) in enumerate(patterns):
        start, end = nfa.add(pattern, ignore_case)
        starts.append(start)
        ends[end] = 1 << number
    start = nfa.closure(starts)

    # subset construction; a match may begin at every byte
    ids, ahead, rows, found = {start: 0}, [start], [], []
    for subset in ahead:
        targets: list[set[int]] = [set() for _ in range(256)]
        for state in subset:
            if nfa.moves[state]:
                accepted, to = nfa.moves[state]
                for byte in accepted:
                    targets[byte].add(to)
        row, known = np.zeros(256, np.int64), {}
        for byte, reached in enumerate(targets):
            key = frozenset(reached)
            if key not in known:
                following = nfa.closure(key | set(starts))
                if following not in ids:
                    ids[following] = len(ids)
                    ahead.append(following)
                known[key] = ids[following]
            row[byte] = known[key]
        rows.append(row)
        found.append(sum(ends[state] for state in subset if state in ends))
    return _minimal(np.array(rows), np.array(found, object))


def _minimal(rows: np.ndarray, found: np.ndarray) -> Automaton:
    """Merge states that accept alike and lead to alike states."""
    group = np.unique(found.astype(np.int64), return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((group, group[rows])), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    groups = range(group.max() + 1)
    first = np.array([np.flatnonzero(group == g)[0] for g in groups])
    order = sorted(groups, key=lambda g: (found[first[g]] != 0, g != group[0]))
    place = np.argsort(order)
    moves = place[group[rows[first[order]]]] * 256
    marks = [int(found[first[g]]) for g in order]
    accepting = next((i for i, mark in enumerate(marks) if mark), len(marks))
    return Automaton(moves.reshape(-1).tolist(), accepting * 256, marks)
