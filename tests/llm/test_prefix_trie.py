"""The conversation trie against a dictionary of prefixes, and its double array against a plain one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from orchard.llm.double_array import pack, step
from orchard.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path int"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node worked out on its own from the members that pass through it."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.append(
            (
                own[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(own),
                sum(len(x) == len(node) + 1 for x in below),
                sum(not any(y[: len(x)] == x and len(y) > len(x) for y in below) for x in below),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def trie(spark, conversations, parts=3):
    rows = [(c, k, *turn, "own", 1) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, ids)
    assert found.columns == COLUMNS
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_random_conversations_equal_a_dictionary(spark):
    rng = random.Random(5)
    turns = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("assistant", ""), ("", "a longer text")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(7))] for c in range(-20, 300)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # many shards, and copies across their borders
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert trie(spark, conversations) == expected(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_common_conversations_and_long_ones(spark):
    same = {c: [("user", "hello"), ("assistant", "x" * 100_000)] for c in range(40_000, 90_000, 7)}
    long = {1: [("user", "again")] * 3000, 2: [("user", "again")] * 2999 + [("user", "else")]}
    found = trie(spark, same | long)
    # Members, depth and saved bytes of the nodes that several conversations share.
    top = {(r[1], r[0]): r for r in found}
    assert len(found) == 1 + 2 + 3001
    assert top[(2, 40_000)][3] == len(same)
    assert top[(2, 40_000)][6] == (len(same) - 1) * 100_000
    assert top[(2, 40_000)][7] == hashlib.sha256(",".join(map(str, same)).encode()).hexdigest()
    assert top[(2999, 1)][3:6] == (2, 2, 2)
    assert top[(1, 1)][6] == 2999 * 5


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [
        (1, 1, "user", "b", "", 0),
        (1, None, None, None, "", 0),  # comes first, as an empty turn
        (2, 0, "", "", "", 0),
        (2, 5, "user", "b", "", 0),
        (2, 5, "user", "b", "", 0),  # a repeated row is a turn of its own
        (None, 0, "user", "b", "", 0),
    ]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs, r.conv_id) for r in found) == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 2)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]


@pytest.mark.parametrize("n_nodes,n_codes", [(1, 1), (500, 3), (3000, 2000), (2000, 40)])
def test_double_array_holds_every_child_and_no_other(n_nodes, n_codes):
    rng = np.random.default_rng(n_nodes)
    edges = sorted({(int(rng.integers(0, max(k // 4, 1))), int(rng.integers(n_codes))) for k in range(n_nodes)})
    kept = [(p, c) for p, c in edges if p <= len(edges)]
    parent, code = (np.array(x) for x in zip(*kept))
    packed = pack(parent, code)
    assert len(set(packed.states.tolist())) == len(kept) + 1
    np.testing.assert_array_equal(step(packed, packed.states[parent], code), packed.states[1:])
    missing = [(p, c) for p in range(0, len(kept), 7) for c in range(0, n_codes, 5) if (p, c) not in set(kept)]
    if missing:
        parent, code = (np.array(x) for x in zip(*missing))
        assert (step(packed, packed.states[parent], code) == -1).all()
