"""Benchmark items in documents against the exact share of their shingles."""

from __future__ import annotations

import random

from orchard.llm import decontaminate
from orchard.llm.decontaminate import drop_contaminated, find_benchmark_items
from tests.llm.texts import documents, prose

ITEMS = [None, "", "two words", *(prose(1000 + i, 6 + 9 * i) for i in range(12))]


def test_items_in_long_and_short_documents(spark, monkeypatch):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    texts: list[str | None] = [None, "", "Two words!", prose(1, 15_000)]
    for i, item in enumerate(ITEMS[3:]):
        before = prose(i, 30 * i * i)
        half = " ".join(item.split()[: len(item.split()) // 2])
        texts += [f"{before} {item.upper()}. {prose(i + 50, 400)}", f"{before} {half} {prose(i + 70, 50)}"]
    docs = documents(spark, texts)
    want = {(2, 2), *((4 + 2 * i, 3 + i) for i in range(12))}
    for size in (decontaminate._INDEX_BYTES, 2000):  # in one part and in several
        monkeypatch.setattr(decontaminate, "_INDEX_BYTES", size)
        found = find_benchmark_items(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want
        assert all(r["containment"] >= 0.8 for r in found)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_items_of_one_shingle_are_always_found(spark):
    items = [prose(5000 + i, 5) for i in range(1500)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"{prose(i, 40)} {item} {prose(i + 9000, 40)}" for i, item in enumerate(items)])
    found = find_benchmark_items(docs, benchmark).where("doc_id = item_id")
    assert found.count() == len(items)


def test_nothing_to_compare(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a text of several words"])
    assert find_benchmark_items(docs, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark).count() == 1
    assert find_benchmark_items(documents(spark, []), benchmark).count() == 0


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    items = ["solar eclipse", "Eclipse", "a total solar eclipse", "Solar eclipse!", "eclipse solar"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, ["We saw a solar eclipse from the harbor.", "eclipse", "solar", "a total solar, eclipse"])
    found = {(r["doc_id"], r["item_id"], r["containment"]) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(0, 0, 1), (0, 1, 1), (0, 3, 1), (1, 1, 1), (3, 0, 1), (3, 1, 1), (3, 2, 1), (3, 3, 1)}
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [2]


def test_repeated_rows_repeat_their_matches(spark):
    benchmark = spark.createDataFrame([(1, prose(3, 30))], "item_id long, text string")
    docs = documents(spark, [prose(3, 30)])
    assert find_benchmark_items(docs.union(docs), benchmark).count() == 2


def test_items_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    items = [prose(300 + i, pick.randint(5, 60)) for i in range(40)]
    texts = []
    for i in range(150):  # some items whole, some with words replaced at one end
        words = pick.choice(items).split()
        cut = pick.randint(0, len(words) // 3)
        texts.append(" ".join([prose(i, pick.randint(0, 300)), *words[cut:], prose(i + 500, 40)]).strip())

    def shingles(text: str) -> set[tuple[str, ...]]:
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    own, wanted = [shingles(t) for t in texts], [shingles(t) for t in items]
    share = {(d, i): len(own[d] & x) / len(x) for d in range(len(texts)) for i, x in enumerate(wanted)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert found == {pair: x for pair, x in share.items() if x >= 0.8}
