"""Mixed order: every document once, and every source within one block of its weight."""

from __future__ import annotations

from collections import Counter

import pytest

from orchard.llm import mixing
from orchard.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, mix string"
SIZES = {"a": 900, "b": 300, "c": 120, None: 40, "": 9}


def mixed(spark, sizes=SIZES, **options):
    sources = [s for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, s, "x") for i, s in enumerate(sources)], SCHEMA).repartition(4)
    return mix_sources(docs, **options).select("doc_id", "source", "mix.*").orderBy("slot", "place").collect()


def test_every_source_keeps_within_one_block_of_its_weight(spark):
    weights = {"a": 5, "b": 3, "c": 1}
    rows = mixed(spark, weights=weights, block_docs=3)
    assert sorted(r["doc_id"] for r in rows) == list(range(sum(SIZES.values())))
    assert len({(r["slot"], r["place"]) for r in rows}) == len(rows)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    total = sum(weights.values()) + 2  # sources without a weight get the least
    taken: Counter = Counter()
    by_slot = {r["slot"]: r["source"] for r in rows}
    last = {s: max(r["slot"] for r in rows if r["source"] == s) for s in SIZES}
    for slot in range(max(by_slot) + 1):
        if slot in by_slot:
            taken[by_slot[slot]] += 1
        for source in SIZES:
            if slot < last[source]:
                assert abs(taken[source] - weights.get(source, 1) / total * (slot + 1)) < 1


def test_weights_hold_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH", 50)
    monkeypatch.setattr(mixing, "_LONGEST", 50)
    weights = {"a": 1, "b": 2, "c": 0.003, "d": 0.7, "e": 0.71}
    sizes = {"a": 2000, "b": 4000, "c": 6, "d": 1400, "e": 1420}
    rows = mixed(spark, sizes, weights=weights, block_docs=1)
    assert len({r["slot"] for r in rows}) == len(rows) == sum(sizes.values())
    taken: Counter = Counter()
    for slot, row in enumerate(rows[:8800]):  # no source has run out yet
        assert row["slot"] == slot and row["release"] <= slot < row["deadline"]
        taken[row["source"]] += 1
        for source, weight in weights.items():
            assert abs(taken[source] - weight / sum(weights.values()) * (slot + 1)) < 1


def test_no_documents_and_repeated_rows(spark):
    assert mixed(spark, {}) == []
    twice = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], SCHEMA)
    assert {r["mix"]["place"] for r in mix_sources(twice).collect()} == {0, 1}


def test_weights_must_be_above_zero(spark):
    for weight in (0, -1, float("inf"), float("nan")):
        with pytest.raises(ValueError, match="above 0"):
            mixed(spark, weights={"a": 1, "b": weight})


def test_order_equals_a_simulation_slot_by_slot(spark):
    weights = {"a": 5.5, "b": 3, "c": 1, "d": 0.2}
    sizes = {"a": 500, "b": 260, "c": 90, "d": 12}
    found = {(r["source"], r["block"]): r["slot"] for r in mixed(spark, sizes, weights=weights, block_docs=2)}
    unit = {s: round(w * mixing._UNIT / sum(weights.values())) for s, w in weights.items()}
    total, taken, want = sum(unit.values()), dict.fromkeys(weights, 0), {}
    for slot in range(max(found.values()) + 1):
        released = [s for s in weights if taken[s] * total < unit[s] * (slot + 1)]
        first = min(released, key=lambda s: (-(-(taken[s] + 1) * total // unit[s]), s))
        if taken[first] * 2 < sizes[first]:
            want[first, taken[first]] = slot
        taken[first] += 1
    assert found == want
