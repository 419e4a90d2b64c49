"""Finding license texts in documents by Patience alignment.

A text and a template are aligned at words that occur once in each: of these
anchors, the longest sequence that has the same order in both is kept, and the
gaps between them are aligned in the same way.  The share of the template's
words that are aligned is its coverage.

Long documents are aligned in windows, so that other copies do not keep a copy's
words from being unique.  Windows open wherever enough of the template's words
follow, an eighth of the template apart.  They are that much longer than the
template or than twice its length: a copy with insertions of up to its own length
lies whole in one of them, wherever it stands.

A longer insertion tears a copy apart.  Its parts still have runs of words in common
with the template, so a text is also searched with everything left out that is far
from such runs: there, the parts stand side by side again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orchard.llm.batches import pieces, utf8
from orchard.llm.hashing import fold_words, mix, word_spans, words
from orchard.llm.license_texts import LICENSE_TEXTS
from orchard.tables import table

MIN_COVERAGE = 0.9

RUN_WORDS = 8  # words in a row that show where a part of a copy lies
_BESIDE = 4  # words on either side of such runs that are kept, as some may be edited
_TORN_WORDS = 5 * RUN_WORDS  # shorter templates have too few runs to be told from chance


def increasing(values: Sequence[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    tails: list[int] = []  # the least last value of a subsequence of each length
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        if k == len(tails):
            tails.append(value)
            ends.append(i)
        else:
            tails[k], ends[k] = value, i
        before[i] = ends[k - 1] if k else -1
    found = []
    i = ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words in a text and a template, increasing in both."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        times, wanted = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if wanted[w] == 1}
        unique = [(i, place[w]) for i, w in enumerate(text[a:b], a) if times[w] == 1 and w in place]
        anchors = [unique[i] for i in increasing([p for _, p in unique])]
        if anchors:
            pairs.extend(anchors)
            starts = [(a, c), *((i + 1, p + 1) for i, p in anchors)]
            gaps.extend((i, j, p, q) for (i, p), (j, q) in zip(starts, [*anchors, (b, d)]))
    return sorted(pairs)


def run_hashes(numbers: np.ndarray) -> np.ndarray:
    """A hash of the ``RUN_WORDS`` word numbers from each place on."""
    total = np.zeros(max(len(numbers) - RUN_WORDS + 1, 0), np.uint64)
    for k in range(RUN_WORDS):
        total = mix(total + numbers[k : k + len(total)].astype(np.uint64) + np.uint64(1))
    return total


class Templates:
    """License texts as sequences of word numbers."""

    def __init__(self, texts: Sequence[tuple[str, str]], threshold: float):
        parts = [re.split("[{}]", text) for _, text in texts]  # every second part is a phrase in braces
        hashes, first = words(*utf8(pa.array([part for own in parts for part in own])))
        self.names = [name for name, _ in texts]
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.templates: list[list[int]] = []
        self.phrases: list[list[tuple[int, int]]] = []
        self.times = np.zeros((len(self.vocabulary), len(texts)), np.float32)
        at = 0
        for k, own in enumerate(parts):
            bounds = first[at : at + len(own) + 1]
            at += len(own)
            self.templates.append(numbers[bounds[0] : bounds[-1]].tolist())
            places = (bounds - bounds[0]).tolist()
            self.phrases.append(list(zip(places[1:-1:2], places[2::2])))
            np.add.at(self.times[:, k], self.templates[k], 1)
        self.runs = [
            np.unique(run_hashes(np.array(t))) if len(t) >= _TORN_WORDS else np.zeros(0, np.uint64)
            for t in self.templates
        ]
        self.all_runs = np.unique(np.concatenate(self.runs)) if self.runs else np.zeros(0, np.uint64)
        self.needed = threshold * np.array([len(t) for t in self.templates])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def copies(self, text: np.ndarray, k: int) -> Iterator[tuple[int, int, int, int]]:
        """(aligned words, first word, end, k) of the copies of template k in a text of word numbers."""
        template = self.templates[k]
        size = len(template)
        step = max(size // 8, 1)
        times = np.where(text >= 0, self.times[text, k], 0)
        places = np.flatnonzero(times)
        order = np.argsort(text[places], kind="stable")
        again = np.flatnonzero(np.diff(text[places][order]) == 0)
        before = np.full(len(places), -1)  # where the same word stands before
        before[order[again + 1]] = places[order[again]]
        for width in (size + step, 2 * size + step):
            # A window can align a word as often as the template has it; count it at its first place there.
            opens = np.maximum(before, places - width) + 1
            gain = np.bincount(np.maximum(opens, 0), times[places], len(text) + 1)
            gain -= np.bincount(places + 1, times[places], len(text) + 1)
            last = -step
            for start in np.flatnonzero(np.cumsum(gain)[:-1] >= self.needed[k]).tolist():
                if start - last < step:
                    continue
                last = start
                window = text[start : start + width].tolist()
                pairs = align(window, template)
                if len(pairs) >= self.needed[k] and self.has_phrases(window, pairs, k):
                    a, b = pairs[0][0], pairs[-1][0] + 1
                    if b - a <= 2 * size:
                        yield len(pairs), start + a, start + b, k

    def torn_copies(
        self, text: np.ndarray, candidates: Sequence[int]
    ) -> Iterator[tuple[tuple[int, int, int, int], np.ndarray]]:
        """Copies with insertions of any length, as in :meth:`copies`, with the places of their aligned words."""
        runs = run_hashes(text)
        some = np.flatnonzero(np.isin(runs, self.all_runs))
        for k in candidates if len(some) else ():
            starts = some[np.isin(runs[some], self.runs[k])]
            depth = np.bincount(np.maximum(starts - _BESIDE, 0), minlength=len(text) + 1)
            depth -= np.bincount(np.minimum(starts + RUN_WORDS + _BESIDE, len(text)), minlength=len(text) + 1)
            near = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
            if len(near) < self.needed[k] or near[-1] - near[0] == len(near) - 1:
                continue  # too little of the template, or all in one piece
            for aligned, a, b, _ in self.copies(text[near], k):
                own = near[a + np.array([i for i, _ in align(text[near[a:b]].tolist(), self.templates[k])])]
                yield (aligned, int(near[a]), int(near[b - 1]) + 1, k), own

    def has_phrases(self, text: list[int], pairs: list[tuple[int, int]], k: int) -> bool:
        """Whether an aligned text has the phrases of template k word for word."""
        template = self.templates[k]
        return all(
            any(a <= p < b and i >= p - a and text[i - p + a : i - p + b] == template[a:b] for i, p in pairs)
            for a, b in self.phrases[k]
        )

    def find(self, text: np.ndarray, candidates: Sequence[int]) -> list[tuple[int, int, int, int]]:
        """The copies of some templates; of those that overlap, the one with most aligned words, then the shortest."""
        found = [copy for k in candidates for copy in self.copies(text, k)]
        chosen: list[tuple[int, int, int, int]] = []
        for copy in sorted(found, key=lambda x: (-x[0], x[2] - x[1], x[1], x[3])):
            if all(copy[2] <= a or b <= copy[1] for _, a, b, _ in chosen):
                chosen.append(copy)
        taken = np.zeros(len(text), bool)
        for _, a, b, _ in chosen:
            taken[a:b] = True
        torn = sorted(self.torn_copies(text, candidates), key=lambda x: (-x[0][0], x[0][2] - x[0][1], x[0][1], x[0][3]))
        for copy, places in torn:
            if not taken[places].any():
                taken[places] = True
                chosen.append(copy)
        return sorted(chosen, key=lambda x: x[1])


def find_licenses(
    docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS, threshold: float = MIN_COVERAGE
) -> DataFrame:
    """Copies of license ``texts`` (identifier, text) in each text of ``docs`` (doc_id, text).

    Returns a row for each copy with a coverage of at least ``threshold``: doc_id,
    license, template (number of the text), coverage, and start and end in code
    points.  Case and punctuation do not matter.  Phrases that a text has in braces
    must be there word for word.  Where copies of several templates
    overlap, the one with the most words in common counts.  Text of any length may be inserted
    into a copy of a template of 40 words or more, as long as the parts between insertions have
    about 16 words or more; a shorter notice may grow to twice its length.  A copy with
    another one inside an insertion counts beside it.  Null and empty texts match nothing; repeated
    rows repeat their copies.
    """
    templates = docs.sparkSession.sparkContext.broadcast(Templates(texts, threshold))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = templates.value
        for rows, data, bounds in pieces(batches):
            hashes, first = words(data, bounds)
            number = known.numbers(hashes)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            present = np.zeros((rows.num_rows, len(known.vocabulary)), np.float32)
            present[owner[number >= 0], number[number >= 0]] = 1
            found = []
            likely = present @ known.times >= known.needed
            for text in np.flatnonzero(likely.any(axis=1)).tolist():
                own = number[first[text] : first[text + 1]]
                for aligned, a, b, k in known.find(own, np.flatnonzero(likely[text]).tolist()):
                    share = aligned / len(known.templates[k])
                    found.append((text, k, first[text] + a, first[text] + b - 1, share))
            if not found:
                continue
            text, k, a, b, coverage = (np.array(x) for x in zip(*found))
            starts, ends = word_spans(fold_words(data), bounds)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id").take(pa.array(text)),
                    "license": [known.names[i] for i in k.tolist()],
                    "template": k,
                    "coverage": coverage,
                    "start": points[starts[a]] - points[bounds[text]],
                    "end": points[ends[b]] - points[bounds[text]],
                }
            )

    schema = "doc_id long, license string, template long, coverage double, start long, end long"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and notices in every document."""
    return find_licenses(table(spark, folder, "documents"))
