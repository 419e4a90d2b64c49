"""Fingerprints: entropies against a plain count, and likeness of edited and foreign texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orchard.llm.fingerprints import WINDOW, _inside, entropy_levels, fingerprint, likeness, rarity, similarity
from tests.llm.texts import documents, prose


def test_entropy_equals_a_count_of_each_window():
    texts = [b"", b"short", b"", b"", b"a" * 40, prose(1, 60).encode(), b"x" * WINDOW, "é".encode() * 20]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    levels = entropy_levels(data)
    for at, level in enumerate(levels.tolist()):
        counts = np.array(list(Counter(data[at : at + WINDOW].tolist()).values())) / WINDOW
        assert abs(level - 1000 * -(counts * np.log2(counts)).sum() / np.log2(WINDOW)) <= 0.51
    whole = [any(a <= at and at + WINDOW <= b for a, b in zip(bounds[:-1], bounds[1:])) for at in range(len(levels))]
    assert _inside(bounds, len(levels)).tolist() == whole


def test_edited_texts_are_alike_and_others_are_not(spark):
    texts = [prose(seed, 20 + 40 * seed) for seed in range(40)]
    texts += [prose(99, 50_000), None, "", "hi", "a" * 5000, texts[7]]
    docs = documents(spark, texts)
    counts = rarity(docs)
    n = sum(max(len((t or "").encode()) - WINDOW + 1, 0) for t in texts)
    assert sum(counts) == n
    cut = F.concat(F.expr("left(text, length(text) - length(text) div 4)"), F.lit(" and a new end"))
    rows = (
        docs.withColumn("edited", cut)
        .select("doc_id", fingerprint("text", counts).alias("a"), fingerprint("edited", counts).alias("b"))
        .withColumn("near", similarity("a", "b"))
    )
    found = {r["doc_id"]: r for r in rows.collect()}
    assert len(found) == len(texts)
    for k in range(41):
        assert found[k]["near"] > 0.5, k
        assert likeness(found[k]["a"], found[(k + 1) % 40]["a"]) < 0.2, k
        assert likeness(found[k]["a"], found[k]["b"]) == likeness(found[k]["b"], found[k]["a"])
    assert found[7]["a"] == found[45]["a"] and likeness(found[7]["a"], found[45]["a"]) == 1.0
    assert found[41]["a"] == found[42]["a"] != found[43]["a"]
    assert likeness(found[42]["a"], found[43]["a"]) == 0.0


def test_an_empty_table_has_no_windows(spark):
    docs = documents(spark, ["x"]).where("false")
    assert sum(rarity(docs)) == 0
    assert docs.select(fingerprint("text", rarity(docs))).count() == 0
