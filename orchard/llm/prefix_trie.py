"""The trie of all conversations' prefixes, with counts for every node.

Conversations that begin with the same turns share a node for each of them.  The
trie tells how many conversations go through a node, and how many bytes a prompt
cache or a packed training set saves by holding shared turns once.

Conversations are sorted by their turns and cut into shards, so a shard holds
the conversations of a few prefixes.  Each is packed as a double-array trie over
the numbers of its turns and walked by all of its conversations at once.  Only nodes
on the first or the last path of a shard can go on in the shard beside it.  Their
counts are added up over all shards, and what neighbours both counted is taken
off; all other nodes are complete where they are.  A frequent opening
therefore spreads over as many shards as its conversations fill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.double_array import pack, step
from orchard.llm.hashing import mix
from orchard.workspace import stored

_ID_RANGE = 1 << 14  # conversation ids that are written out together
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NO_ONE = hashlib.sha256(b"").hexdigest()

_NODE = {
    "k1": pa.int64(), "k2": pa.int64(), "p1": pa.int64(), "p2": pa.int64(), "depth": pa.int64(),
    "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "upper": pa.bool_(),
}
_PATH = pa.list_(pa.int64())  # first hash, second hash and bytes of each turn
_SHARD = pa.schema([*_NODE.items(), ("shard", pa.int32()), ("first", _PATH), ("last", _PATH)])
_SHARD_DDL = (
    "k1 long, k2 long, p1 long, p2 long, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, upper boolean, "
    "shard int, first array<long>, last array<long>"
)


def _rows(columns: dict[str, object], size: int) -> pa.RecordBatch:
    """A batch of ``size`` rows with nulls in the columns that are left out."""
    arrays = [
        pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _SHARD
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=_SHARD)


def _child_keys(keys: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """The 128-bit keys of nodes, from their parents' and the hashes of their last turns."""
    return mix(keys * _STEP + turns.view(np.uint64)[:, :2])


def _both_counted(last: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """What two neighbouring shards both counted, as rows to be added to the nodes that they share."""
    reach = min(len(last), len(first))
    shared = int(np.argmin(np.append((last[:reach, :2] == first[:reach, :2]).all(axis=1), False)))
    keys = np.zeros((shared + 1, 2), np.uint64)
    for depth in range(shared):
        keys[depth + 1] = _child_keys(keys[depth : depth + 1], last[depth : depth + 1])[0]
    size = np.append(0, last[:shared, 2])
    columns = {
        "k1": keys[:, 0].view(np.int64),
        "k2": keys[:, 1].view(np.int64),
        "n_convs": np.zeros(shared + 1, np.int64),
        "n_children": -(np.arange(shared + 1) < shared).astype(np.int64),
        # A conversation that the next one continues is no leaf.
        "n_leaves": np.full(shared + 1, -int(shared == len(last))),
        "saved_tokens": np.cumsum(size[::-1])[::-1],
        "upper": np.ones(shared + 1, bool),
    }
    return _rows(columns, shared + 1)


def _shard_nodes(paths: list[np.ndarray], convs: np.ndarray, copies: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The nodes of a shard: sorted different conversations, each with its least id, its copies and their digest."""
    turns = np.concatenate([np.zeros((0, 3), np.int64), *paths])
    length = np.array([len(p) for p in paths])
    start = np.cumsum(length) - length
    numbers = [np.unique(turns[:, k], return_inverse=True)[1] for k in (0, 1)]
    code = np.unique(numbers[0] * (len(turns) + 1) + numbers[1], return_inverse=True)[1]

    # Number the nodes depth by depth; conversations that share one are neighbours.
    node = np.zeros(len(paths), np.int64)
    parents, codes, keys, sizes = [], [], [np.zeros((1, 2), np.uint64)], [np.zeros(1, np.int64)]
    level = [0, 1]
    alive = np.flatnonzero(length > 0)
    while len(alive):
        at = start[alive] + len(level) - 2
        new = np.ones(len(alive), bool)
        new[1:] = (np.diff(node[alive]) != 0) | (np.diff(code[at]) != 0)
        parents.append(node[alive][new])
        codes.append(code[at][new])
        keys.append(_child_keys(keys[-1][parents[-1] - level[-2]], turns[at][new]))
        sizes.append(turns[at, 2][new])
        node[alive] = level[-1] + np.cumsum(new) - 1
        level.append(level[-1] + int(new.sum()))
        alive = alive[length[alive] > len(level) - 2]
    parent = np.concatenate([np.zeros(0, np.int64), *parents])
    trie = pack(parent, np.concatenate([np.zeros(0, np.int64), *codes]))

    # All conversations walk the trie together and leave their mark at each state.
    n_states = len(trie.check)
    n_convs, least = np.zeros(n_states, np.int64), np.full(n_states, np.iinfo(np.int64).max)
    upper, digest = np.zeros(n_states, bool), np.full(n_states, None, object)
    state, alive, depth = np.zeros(len(paths), np.int64), np.arange(len(paths)), 0
    while len(alive):
        np.add.at(n_convs, state[alive], copies[alive])
        np.minimum.at(least, state[alive], convs[alive])
        upper[state[alive[(alive == 0) | (alive == len(paths) - 1)]]] = True
        alive = alive[length[alive] > depth]
        state[alive] = step(trie, state[alive], code[start[alive] + depth])
        depth += 1
    digest[state] = ends

    n_convs, least, upper, digest = (x[trie.states] for x in (n_convs, least, upper, digest))
    n_children = np.bincount(parent, minlength=len(n_convs))
    n_leaves = (n_children == 0).astype(np.int64)
    saved = (n_convs - 1) * np.concatenate(sizes)
    for low, high in zip(level[-2:0:-1], level[:1:-1]):  # children before their parents
        np.add.at(n_leaves, parent[low - 1 : high - 1], n_leaves[low:high])
        np.add.at(saved, parent[low - 1 : high - 1], saved[low:high])
    key = np.concatenate(keys).view(np.int64)
    above = np.append(0, parent)
    no_root = np.arange(len(above)) == 0
    columns = {
        "k1": key[:, 0],
        "k2": key[:, 1],
        "p1": pa.array(key[above, 0], mask=no_root),
        "p2": pa.array(key[above, 1], mask=no_root),
        "depth": np.repeat(np.arange(len(level) - 1), np.diff(level)),
        "conv_id": least,
        "parent_conv_id": pa.array(least[above], mask=no_root | upper[above]),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved,
        "ends_sha256": digest,
        "upper": upper,
    }
    return _rows(columns, len(above))


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tries of one partition: a shard for each batch, then a row with the partition's first and last path."""
    partition, first, last = None, None, None
    waiting = None  # the last conversation, whose copies may go on in the next batch
    while True:
        batch = next(batches, None)
        found = [waiting] if waiting else []
        if batch is not None and batch.num_rows:
            partition = batch.column("shard")[0].as_py()
            path = batch.column("path")
            bounds = path.offsets.to_numpy()
            flat = np.stack([path.flatten().field(k).to_numpy() for k in range(3)], axis=1)
            for k, (conv, copies, ids) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("conv_id", "copies", "ids")))
            ):
                own = flat[bounds[k] - bounds[0] : bounds[k + 1] - bounds[0]]
                if found and np.array_equal(found[-1][0], own):
                    found[-1][1] = min(found[-1][1], conv)
                    found[-1][2] += copies
                    found[-1][3].update(b"," + ids.encode())
                else:
                    found.append([own, conv, copies, hashlib.sha256(ids.encode())])
            waiting = found.pop()
        elif batch is None:
            waiting = None
        if found:
            paths, convs, copies, ends = zip(*found)
            if last is None:
                first = paths[0]
            else:
                yield _both_counted(last, paths[0])
            last = paths[-1]
            yield _shard_nodes(list(paths), np.array(convs), np.array(copies), [x.hexdigest() for x in ends])
        if batch is None:
            break
    if last is not None:
        yield _rows({"shard": [partition], "first": [first.ravel()], "last": [last.ravel()]}, 1)


def _join_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _both_counted(*(np.array(row[c], np.int64).reshape(-1, 3) for c in ("before", "first")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, given as ``turns`` (conv_id, turn, role, text).

    The root stands for no turn, and a node of depth d for the first d turns of
    its members.  ``conversations`` (conv_id) may add conversations without turns,
    which are members of the root alone.  Columns:

    - conv_id, the least member; depth; parent_conv_id, that of the parent (null for the root)
    - n_convs, members; n_children; n_leaves, nodes without children in the subtree, its top included
    - saved_tokens, bytes of UTF-8 text saved in the subtree by storing each node's last text once
    - ends_sha256, SHA-256 of the ids of the conversations that end here, rising and comma-joined

    Turns are ordered by number, null first; turns with the same number (repeated
    rows too) count one by one, in an order that depends on their contents alone.
    A null role or text is an empty one.  Rows without conv_id are left out.  No
    conversations give no nodes.  The length of texts does not matter; a
    conversation is held as 24 bytes for each of its turns.
    """
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashes = [F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")]
    turn = F.struct("turn", *hashes, F.octet_length(content[1]).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    path = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["size"]))
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))
    # Equal conversations travel together, in runs of ids that stay small.
    runs = (
        paths.groupBy("path", F.floor(F.col("conv_id") / _ID_RANGE).alias("run"))
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("copies"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        )
    )
    shards = runs.repartitionByRange("path").sortWithinPartitions("path", "run").drop("run")
    numbered = shards.withColumn("shard", F.spark_partition_id())
    found = stored(numbered.mapInArrow(_build_shards, _SHARD_DDL), "trie-shards")

    # One row for each partition.
    before = F.lag("last").over(Window.orderBy("shard")).alias("before")
    borders = found.where("shard IS NOT NULL").select("first", before)
    joints = borders.where("before IS NOT NULL").mapInArrow(_join_shards, _SHARD_DDL)
    least = [F.min(c).alias(c) for c in ("p1", "p2", "depth", "conv_id", "ends_sha256")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = stored(found.where("upper").union(joints).groupBy("k1", "k2").agg(*least, *sums), "trie-tops")

    inner = found.where("NOT upper")
    below = ["p1", "p2", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = upper.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    joined = inner.where("parent_conv_id IS NULL").select(below).union(upper.select(below))
    nodes = inner.where("parent_conv_id IS NOT NULL").unionByName(joined.join(parents, ["p1", "p2"], "left"), True)
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ONE)).alias("ends_sha256"),
    )
