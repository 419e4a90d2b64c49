"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from orchard.llm.spellings import spelling_variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def spellings(word: str, letters: str) -> set[str]:
    """All words that one edit makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deleted = {a + b[1:] for a, b in cuts if b}
    return (deleted | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if b or not k}) - {word}


def expected(occurrences: list[str]) -> list[tuple]:
    """Forms and roots from looking up every possible edit."""
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 7 and n >= 2}
    letters = "".join(sorted(set("".join(counts))))
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in spellings(word, letters) if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows)


def groups(spark, occurrences):
    rows = [(w, 1, "own", 2.0) for w in occurrences]
    words = spark.createDataFrame(rows, "word string, n int, form string, side double")
    found = spelling_variants(words.repartition(3))
    assert found.columns == COLUMNS
    return sorted(tuple(r) for r in found.collect())


def test_all_near_words_are_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 11))) for _ in range(2500)]
    words += ["".join(rng.choice("abcdefghij") for _ in range(12)) for _ in range(200)]
    words += [rng.choice(sorted(spellings(w, "xé"))) for w in words[-200:]]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 30]))]
    assert groups(spark, occurrences) == expected(occurrences)


def test_chains_ties_and_odd_words(spark):
    # Each form is ten times as frequent as the spelling before it.
    times = {"lantern": 2000, "lanterm": 200, "lantorm": 20, "lamtorm": 2, "zzzzzzz": 2, "zzzzzzzz": 20, "yzzzzzz": 20}
    times |= {"a" * 3000: 2, "a" * 2999: 20, "single-use": 1, "short": 9}
    times |= {"日本語日本語日": 2, "日本語日本語日本": 30}
    occurrences = [w for w, n in times.items() for _ in range(n)]
    found = groups(spark, [*occurrences, None, ""])
    assert found == expected(occurrences)
    roots = {r[0]: r[1:3] for r in found}
    assert roots["lamtorm"] == ("lantorm", "lantern")
    assert roots["zzzzzzz"] == ("yzzzzzz", "yzzzzzz")
    assert groups(spark, []) == []
