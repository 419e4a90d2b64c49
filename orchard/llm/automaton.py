"""One deterministic automaton for many regular expressions over bytes.

The expressions are read into a nondeterministic automaton, made deterministic
by subset construction and minimized by partition refinement.  The result is a
flat transition array that takes one look-up per byte for all expressions
together.  Understood are ASCII literals, escapes (``\\xHH`` and escaped
punctuation), classes without negation, groups, ``|``, ``?``, ``*``, ``+`` and
``{n}``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class _Reader:
    """Reads one expression into the states of a shared nondeterministic automaton."""

    def __init__(self, pattern: str, moves: list, skips: list, any_case: bool):
        self.pattern, self.at, self.moves, self.skips, self.any_case = pattern, 0, moves, skips, any_case

    def state(self) -> int:
        self.moves.append([])
        self.skips.append([])
        return len(self.moves) - 1

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def alternatives(self, start: int) -> int:
        ends = [self.sequence(start)]
        while self.peek() == "|":
            self.at += 1
            ends.append(self.sequence(start))
        end = self.state()
        for e in ends:
            self.skips[e].append(end)
        return end

    def sequence(self, start: int) -> int:
        while self.peek() not in ("", "|", ")"):
            start = self.repeated(start)
        return start

    def repeated(self, start: int) -> int:
        begin = self.at
        enter = self.state()
        self.skips[start].append(enter)
        end = self.atom(enter)
        sign = self.peek()
        if sign == "{":
            close = self.pattern.index("}", self.at)
            times, after = int(self.pattern[self.at + 1 : close]), close + 1
            for _ in range(times - 1):
                self.at = begin
                end = self.atom(end)
            self.at = after
        elif sign and sign in "?*+":
            self.at += 1
            leave = self.state()
            self.skips[end].append(leave)
            if sign in "*+":
                self.skips[end].append(enter)
            if sign in "?*":
                self.skips[enter].append(leave)
            end = leave
        return end

    def atom(self, start: int) -> int:
        if self.peek() == "(":
            self.at += 1
            end = self.alternatives(start)
            self.at += 1
            return end
        members = self.members() if self.peek() == "[" else {self.character()}
        if self.any_case:
            members |= {ord(chr(b).swapcase()) for b in members if chr(b).isalpha()}
        end = self.state()
        self.moves[start].append((frozenset(members), end))
        return end

    def members(self) -> set[int]:
        self.at += 1
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.character()
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                high = self.character()
            found.update(range(low, high + 1))
        self.at += 1
        return found

    def character(self) -> int:
        c = self.pattern[self.at]
        self.at += 1
        if c == "\\":
            c = self.pattern[self.at]
            self.at += 1
            if c == "x":
                self.at += 2
                return int(self.pattern[self.at - 2 : self.at], 16)
        return ord(c)


class Automaton(NamedTuple):
    """``table[state + classes[byte]]`` is the next state; states are multiples of the row length.

    States of ``accepting`` or more end a match; ``found[state]`` has the numbers
    of the expressions.  ``dead`` is the state without a way to a match, or -1.
    """

    classes: bytes
    table: list[int]
    start: int
    accepting: int
    found: dict[int, tuple[int, ...]]
    dead: int


def compile_expressions(
    patterns: Sequence[tuple[str, bool]], anywhere: bool = True, reverse: bool = False
) -> Automaton:
    """The automaton of ``(expression, letters in either case)`` pairs.

    It finds the end of every match that starts anywhere, or only of those that
    start where it is started.  ``reverse`` reads texts from their end.
    """
    moves: list[list[tuple[frozenset[int], int]]] = []
    skips: list[list[int]] = []
    starts, ends = [], {}
    for number, (pattern, any_case) in enumerate(patterns):
        reader = _Reader(pattern, moves, skips, any_case)
        start = reader.state()
        end = reader.alternatives(start)
        starts.append(end if reverse else start)
        ends[start if reverse else end] = number
    if reverse:
        back_moves, back_skips = [[] for _ in moves], [[] for _ in skips]
        for s in range(len(moves)):
            for members, t in moves[s]:
                back_moves[t].append((members, s))
            for t in skips[s]:
                back_skips[t].append(s)
        moves, skips = back_moves, back_skips

    def closure(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for t in skips[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(seen)

    # Bytes that no expression tells apart share a column.
    sets = list({members for m in moves for members, _ in m})
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]

    # Subset construction.
    first = closure(set(starts))
    numbers, order, rows = {first: 0}, [first], []
    for subset in order:
        row = []
        for b in sample:
            target = {t for s in subset for members, t in moves[s] if b in members}
            target = closure(target | set(starts)) if anywhere else closure(target)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        rows.append(row)
    outputs = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in order]

    # Minimization: split groups of states until all members of a group move alike.
    group = {o: i for i, o in enumerate(dict.fromkeys(outputs))}
    part = [group[o] for o in outputs]
    while True:
        keys = [(part[s], *(part[t] for t in rows[s])) for s in range(len(rows))]
        group = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        new = [group[k] for k in keys]
        if len(group) == len(set(part)):
            break
        part = new

    # Number the groups so that those that end a match come last.
    member = {p: s for s, p in reversed(list(enumerate(part)))}
    ranked = sorted(member, key=lambda p: (bool(outputs[member[p]]), p))
    width = len(kinds)
    place = {p: i * width for i, p in enumerate(ranked)}
    table = [place[part[t]] for p in ranked for t in rows[member[p]]]
    accepting = width * sum(not outputs[member[p]] for p in ranked)
    found = {place[p]: outputs[member[p]] for p in ranked if outputs[member[p]]}
    empty = numbers.get(frozenset())
    return Automaton(classes, table, place[part[0]], accepting, found, place[part[empty]] if empty is not None else -1)
