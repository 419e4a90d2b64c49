"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from orchard.llm import neardup
from orchard.llm.bag_minhash import count_elements, signatures
from orchard.llm.neardup import keep_one_of_each_class, near_duplicate_classes
from tests.llm.texts import documents, prose


def bag(text: str) -> Counter:
    words = re.findall(r"\w+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def classes(texts: list[str | None]) -> dict[int, int]:
    bags = [bag(t or "") for t in texts]
    found = {i: i for i in range(len(texts))}
    for i in range(len(texts)):
        for j in range(i):
            both = sum((bags[i] & bags[j]).values())
            alike = both and both >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - both)
            if texts[i] is not None and (texts[i] == texts[j] or alike) and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


def test_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 4)  # large groups meet in several blocks
    texts: list[str | None] = [None, None, "", "", "!!", "one two", "One, two.", "one three"]
    texts += [prose(i, 120) for i in range(10)]
    for k in range(15):  # copies of one text, each with other words at its end
        texts.append(" ".join([*prose(0, 120).split()[: 119 - k], *prose(100 + k, k).split()]))
    texts += [prose(1, 120)] * 3 + ["again and again " * 50, "again and again " * 20, prose(7, 20_000)]
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == classes(texts)
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), None])
    found = near_duplicate_classes(docs.union(docs)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["kept"]) for r in found) == [(k, k, True) for k in range(3)]


def test_one_row_of_each_class_is_kept(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), None])
    kept = keep_one_of_each_class(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]
    assert keep_one_of_each_class(docs.limit(0)).count() == 0


def test_no_documents(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_signatures_estimate_weighted_jaccard():
    a = np.repeat(np.arange(1, 301, dtype=np.uint64), np.arange(300) % 7 + 1)
    b = np.repeat(np.arange(101, 401, dtype=np.uint64), np.arange(300) % 5 + 1)
    bags = Counter(a.tolist()), Counter(b.tolist())
    truth = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
    sets = count_elements(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
    first, second = signatures(*sets, 2, 4096)
    assert abs((first == second).mean() - truth) < 0.03
