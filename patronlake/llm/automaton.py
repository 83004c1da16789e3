"""Deterministic automata over bytes, compiled from regular expressions.

Patterns know literals, ``\\xHH``, classes, groups, ``|``, ``? * + {m} {m,}
{m,n}`` and a leading ``(?i)``, which lets letters match in either case. Their
states are built by subset construction and merged by minimisation, and what is
left is an array of transitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_ALL = (1 << 256) - 1
_REPEATS = re.compile(r"\{(\d+)(,?)(\d*)\}")
_TIMES = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Pattern:
    """A pattern as nested tuples: a set of bytes as an integer, ("cat", parts), ("alt", parts), ("rep", part, least, most)."""

    def __init__(self, text: str):
        self.any_case = text.startswith("(?i)")
        self.text, self.at = text[4:] if self.any_case else text, 0
        self.tree = self._either()
        if self.at < len(self.text):
            raise ValueError(f"can't read {text!r} from {self.text[self.at:]!r} on")

    def _next(self) -> str:
        return self.text[self.at:self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _either(self):
        parts = [self._sequence()]
        while self._next() == "|":
            self._take()
            parts.append(self._sequence())
        return parts[0] if len(parts) == 1 else ("alt", parts)

    def _sequence(self):
        parts = []
        while self._next() not in ("", "|", ")"):
            part = self._atom()
            while self._next() and self._next() in "?*+{":
                if self._next() == "{":
                    found = _REPEATS.match(self.text, self.at)
                    self.at = found.end()
                    least = int(found[1])
                    part = ("rep", part, least, int(found[3]) if found[3] else None if found[2] else least)
                else:
                    part = ("rep", part, *_TIMES[self._take()])
            parts.append(part)
        return ("cat", parts)

    def _atom(self):
        char = self._take()
        if char == "(":
            inner = self._either()
            self._take()
            return inner
        if char == "[":
            return self._class()
        return self._bytes(self._byte(char))

    def _byte(self, char: str) -> int:
        if char == "\\" and self._next() == "x":
            self.at += 3
            return int(self.text[self.at - 2:self.at], 16)
        return ord(self._take() if char == "\\" else char)

    def _bytes(self, first: int, last: int | None = None) -> int:
        found = 0
        for byte in range(first, (first if last is None else last) + 1):
            found |= 1 << byte
            if self.any_case and chr(byte).isalpha() and byte < 128:
                found |= 1 << (byte ^ 32)
        return found

    def _class(self) -> int:
        inverted = self._next() == "^"
        self.at += inverted
        found = 0
        while self._next() != "]":
            first = last = self._byte(self._take())
            if self._next() == "-" and self.text[self.at + 1] != "]":
                self._take()
                last = self._byte(self._take())
            found |= self._bytes(first, last)
        self._take()
        return _ALL ^ found if inverted else found


def _backwards(tree):
    if isinstance(tree, int):
        return tree
    if tree[0] == "rep":
        return ("rep", _backwards(tree[1]), *tree[2:])
    return (tree[0], [_backwards(part) for part in (tree[1][::-1] if tree[0] == "cat" else tree[1])])


class _Steps:
    """States joined by bytes (``moves``) or by nothing (``free``)."""

    def __init__(self):
        self.moves: list[list[tuple[int, int]]] = []
        self.free: list[list[int]] = []

    def state(self, *before: int) -> int:
        self.moves.append([])
        self.free.append([])
        for s in before:
            self.free[s].append(len(self.free) - 1)
        return len(self.free) - 1

    def add(self, tree, start: int) -> int:
        """Lead from ``start`` through the pattern; returns where it ends."""
        if isinstance(tree, int):
            self.moves[start].append((tree, self.state()))
            return len(self.free) - 1
        if tree[0] == "cat":
            for part in tree[1]:
                start = self.add(part, start)
            return start
        if tree[0] == "alt":
            return self.state(*[self.add(part, self.state(start)) for part in tree[1]])
        _, part, least, most = tree
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state(start)
            self.free[self.add(part, loop)].append(loop)
            return self.state(loop)
        ends = [start]
        for _ in range(most - least):
            ends.append(self.add(part, self.state(ends[-1])))
        return self.state(*ends)

    def closure(self, states: Sequence[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class Automaton:
    """All ``patterns`` at once.

    ``table[state, classes[byte]]`` is the next state; states from
    ``accepting`` on end a match of the patterns set in ``ends[state]``.
    ``anywhere`` lets matches start at every byte, else only at the first, and
    reports only the nearest end of each: what could follow it would multiply
    the states. ``backwards`` reads the text from its end. ``dead`` never ends
    a match.
    """

    def __init__(self, patterns: Sequence[str], anywhere: bool = False, backwards: bool = False):
        steps = _Steps()
        first = steps.state()
        trees = [_Pattern(p).tree for p in patterns]
        lasts = [steps.add(_backwards(t) if backwards else t, steps.state(first)) for t in trees]
        # Bytes that every set of the patterns has or lacks together are one class.
        sets = sorted({s for moves in steps.moves for s, _ in moves})
        kinds: dict[tuple[bool, ...], int] = {}
        self.classes = np.array([kinds.setdefault(tuple(bool(s >> b & 1) for s in sets), len(kinds)) for b in range(256)])
        in_set = {s: [kind[i] for kind in kinds] for i, s in enumerate(sets)}

        closed = [steps.closure([s]) for s in range(len(steps.free))]
        over = [any(last in states for last in lasts) for states in closed]
        begin = closed[first]
        known, todo, table = {begin: 0}, [begin], []
        while todo:
            now, row = todo.pop(0), []
            moves = [(in_set[s], closed[to]) for state in now if not (anywhere and over[state]) for s, to in steps.moves[state]]
            for kind in range(len(kinds)):
                after = frozenset().union(*[to for has, to in moves if has[kind]], begin if anywhere else ())
                if after not in known:
                    known[after] = len(known)
                    todo.append(after)
                row.append(known[after])
            table.append(row)
        ends = np.array([sum(1 << i for i, last in enumerate(lasts) if last in states) for states in known])
        self._minimise(np.array(table), ends)

    def _minimise(self, table: np.ndarray, ends: np.ndarray) -> None:
        """States are one where they end the same patterns and lead to the same states."""
        groups = np.unique(ends, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == groups.max():
                break
            groups = finer
        # Groups follow the patterns that they end, so those that end none come first.
        _, sample = np.unique(groups, return_index=True)
        self.table, self.ends, self.start = groups[table[sample]], ends[sample], int(groups[0])
        self.accepting = int(np.count_nonzero(self.ends == 0))
        still = (self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.ends == 0)
        self.dead = int(np.flatnonzero(still)[0]) if still.any() else -1

    def reach(self, data: bytes, start: int, stop: int) -> int:
        """The furthest end of a match that begins at ``start`` and goes no further than ``stop``; -1 if none.

        ``stop`` before ``start`` reads backwards.
        """
        step = 1 if stop >= start else -1
        state, found = self.start, start if self.start >= self.accepting else -1
        for at in range(start, stop, step):
            state = self.table[state, self.classes[data[at if step > 0 else at - 1]]]
            if state == self.dead:
                break
            if state >= self.accepting:
                found = at + step
        return found
