"""Shifts between groups, against the definition at every value."""

from __future__ import annotations

import random

from orchard.operators import drift
from orchard.operators.drift import value_drift
from orchard.workspace import stored


def by_definition(own: list[float], others: list[float]) -> float | None:
    if not own or not others:
        return None
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(own, x) - share(others, x)) for x in own + others)


def test_drift_equals_the_definition(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "b", "c", None]), pick.choice([0.0, 0.0, 1.5, pick.gauss(0, 2), None])) for _ in range(600)]
    rows += [("a", float("nan")), ("empty", None), ("far", 99.0), ("far", 98.0)]
    df = spark.createDataFrame([(g, x, None if g != "b" else 1.0) for g, x in rows], "name string, x double, y double")
    found = {(r["name"], r["column"]): tuple(r)[2:] for r in value_drift(df.repartition(3), "name", ["x", "y"]).collect()}
    assert len(found) == 12
    for name in {g for g, _ in rows}:
        own, others = ([x for g, x in rows if (g == name) is side and x is not None and x == x] for side in (True, False))
        n, missing, drift = found[name, "x"]
        assert (n, n + missing) == (len(own), sum(g == name for g, _ in rows))
        want = by_definition(own, others)
        assert drift == want if want is None else abs(drift - want) < 1e-12
        assert found[name, "y"][2] is None  # only one group has values


def test_more_values_make_more_ranges_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(drift, "_PART_ROWS", 50)
    written = {}

    def keep(df, purpose):
        written[purpose] = stored(df, purpose)
        return written[purpose]

    monkeypatch.setattr(drift, "stored", keep)
    df = spark.range(4000).selectExpr("if(id < 1000, 'a', 'b') AS name", "double(id) AS x")
    assert [(r["name"], r.n, r.drift) for r in value_drift(df, "name", ["x"]).orderBy("name").collect()] == [
        ("a", 1000, 1.0),
        ("b", 3000, 1.0),
    ]
    sizes = [r["count"] for r in written["value-counts"].groupBy("part").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 3 * 50


def test_no_rows(spark):
    assert value_drift(spark.createDataFrame([], "name string, x double"), "name", ["x"]).count() == 0
