"""Terms on the rise, against a direct count over the posts' first arrivals."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from orchard.operators.trends import rising_terms
from orchard.plans import posts


def by_counting(texts: list[tuple[dt.datetime, list[str]]]) -> list[tuple]:
    totals, counts = Counter(), defaultdict(Counter)
    for week, tokens in texts:
        totals[week] += 1
        counts[week].update(set(tokens) - {""})
    out = []
    for week in totals:
        before = week - dt.timedelta(days=7)
        share = lambda w, term: Fraction(counts[w][term], totals[w]) if w in totals else Fraction(0)
        rises = {term: share(week, term) - share(before, term) for term in counts[week]}
        best = sorted((t for t in rises if rises[t] > 0), key=lambda t: (-rises[t], t.encode()))[:10]
        for rank, term in enumerate(best, 1):
            out.append((week, rank, term, counts[week][term], float(share(week, term)), float(rises[term])))
    return sorted(out)


def test_a_week_without_a_week_before_and_ties(spark):
    weeks = [dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 31)]
    rows = [(weeks[0], ["b", "a", "a", ""]), (weeks[1], ["a"]), (weeks[1], ["a", "b"]), (weeks[2], ["a"]), (weeks[2], None)]
    found = rising_terms(spark.createDataFrame(rows, "week_start timestamp, tokens array<string>"))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [(weeks[0], 1, "a", 1), (weeks[0], 2, "b", 1), (weeks[2], 1, "a", 1)]
