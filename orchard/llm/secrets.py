"""Finding secrets in texts with one automaton for all rules.

A rule is a regular expression and the least length of what it must match.  The
combined automaton reads each text's UTF-8 bytes once and reports where the
shortest match of any rule ends; the rule's own automaton then reads back to
where that match starts, and the match grows by the value bytes after it.  Matches of one
rule do not overlap, and one that turns out too short is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orchard.llm.automaton import Automaton, compile_expressions
from orchard.llm.batches import pieces
from orchard.tables import table


class Rule(NamedTuple):
    """``detect`` followed by as many ``value`` bytes as there are.

    ``detect`` ends with the first of those bytes, so each match is reported once.
    With ``counted`` the least length is that of the value, else of the match.
    """

    kind: str
    detect: str
    value: str
    least: int
    any_case: bool = False
    counted: bool = False


# Assignments of passwords and keys in code and settings files, access key ids,
# and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]""",
        r"[A-Za-z0-9+/_.=\-]",
        6,
        any_case=True,
        counted=True,
    ),
    Rule("access", "AKIA[A-Z0-9]", "[A-Z0-9]", 20),
    Rule("hex", "[0-9a-f]{24}", "[0-9a-f]", 24),
)

# Published token formats of hosting, chat and payment services, signed web
# tokens, and the first line of private keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+\x20)*PRIVATE KEY-----", r"-", 27),
    Rule("code_host", r"gh(p|o|u|s|r)_[A-Za-z0-9]", "[A-Za-z0-9]", 40),
    Rule("chat", r"xox(b|a|p|r|s)-[A-Za-z0-9\-]", r"[A-Za-z0-9\-]", 15),
    Rule("payment", r"(s|r)k_(live|test)_[A-Za-z0-9]", "[A-Za-z0-9]", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]", r"[A-Za-z0-9_\-]", 30),
)

RULES = BASE_RULES + MORE_RULES


class Scanner:
    """The automata of a set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        expressions = [(r.detect, r.any_case) for r in rules]
        self.all = compile_expressions(expressions)
        self.back = [compile_expressions([e], anywhere=False, reverse=True) for e in expressions]
        self.value = []  # the bytes that go on with a value, by rule
        for r in rules:
            one = compile_expressions([(r.value, r.any_case)], anywhere=False)
            self.value.append({b for b in range(256) if _longest(one, (b,))})

    def scan(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every match in byte offsets, in order."""
        classes, table, state, accepting, found, _ = self.all
        done = [0] * len(self.rules)
        matches = []
        for at, c in enumerate(text.translate(classes)):
            state = table[state + c]
            if state >= accepting:
                for number in found[state]:
                    if at >= done[number]:
                        match = self._match(text, number, done[number], at)
                        if match:
                            done[number] = match[2]
                            if match[3] >= self.rules[number].least:
                                matches.append(match[:3])
        return sorted(matches)

    def _match(self, text: bytes, number: int, after: int, at: int) -> tuple[int, int, int, int] | None:
        """The match whose detected part ends at byte ``at`` and starts at ``after`` or later."""
        start = _longest(self.back[number], reversed(text[after : at + 1]))
        if not start:
            return None
        end = at + 1
        while end < len(text) and text[end] in self.value[number]:
            end += 1
        begin = at + 1 - start
        return begin, number, end, end - (at if self.rules[number].counted else begin)


def _longest(automaton: Automaton, text) -> int:
    """Length of the longest match at the start of ``text``; 0 without one."""
    classes, table, state, accepting, _, dead = automaton
    longest = 0
    for n, b in enumerate(text, 1):
        state = table[state + classes[b]]
        if state >= accepting:
            longest = n
        elif state == dead:
            break
    return longest


def describe(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_assign", pa.int64()),
        ("n_access", pa.int64()),
        ("n_hex", pa.int64()),
        ("base_sha256", pa.string()),
        ("spans", pa.string()),
    ]
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text of ``docs`` (doc_id, text); other columns are ignored.

    Returns a row for each row of ``docs``: the number of spans of each base
    rule, a digest of the base spans, and all spans as ``kind:start:end`` in code
    points (end exclusive), by start and then by rule.  A null text is empty.
    """
    scanner = Scanner()
    kinds = [r.kind for r in scanner.rules]
    base = len(BASE_RULES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            # Code points before each byte: bytes of the form 10xxxxxx continue one.
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            out = []
            for doc_id, low, high in zip(rows.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                found = [
                    (int(points[low + start] - points[low]), number, int(points[low + end] - points[low]))
                    for start, number, end in scanner.scan(data[low:high].tobytes())
                ]
                spans = [(start, kinds[number], end) for start, number, end in found]
                own = [(start, kinds[number], end) for start, number, end in found if number < base]
                counts = [sum(kind == k for _, k, _ in own) for kind in kinds[:base]]
                digest = hashlib.sha256(describe(own).encode()).hexdigest()
                out.append((doc_id, *counts, digest, describe(spans)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out), _RESULT)], schema=_RESULT
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(table(spark, folder, "documents"))
