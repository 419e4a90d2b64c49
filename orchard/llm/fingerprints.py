"""Document fingerprints from their least probable passages, for telling how alike two texts are.

Every window of ``WINDOW`` bytes has an entropy, and how rare that entropy is in
the whole corpus ranks the window: text that looks like most text says little
about the document it stands in.  A window that is the rarest around in enough
runs of neighbours becomes a feature.  Features go into a chain of Bloom filters
of fixed size, in the order of the text; once a filter has its share, the next one
starts.  Two fingerprints are compared by the bits that their filters have in common,
beyond those expected by chance.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.batches import pieces
from orchard.llm.hashing import SubstringHasher, mix

WINDOW = 16
_RUN = WINDOW  # a run is never longer than a window, so none reaches from one text into another
_WINS = 8  # runs in which a window must be the rarest
_LEVELS = 1000
_DULL = 100  # levels so low that the window hardly holds more than one character

_FILTER_BITS = 2048
_FILTER_FEATURES = 160
_PROBES = 5
_CHANCE_SPREAD = 3.0  # standard deviations of the overlap by chance that count for nothing

# What the c-th equal byte adds to the sum of c * log2(c) over a window, as whole
# numbers, so that equal windows have equal sums wherever they stand.
_COUNTS = np.arange(1, WINDOW + 1)
_SUMS = np.round(np.append(0, _COUNTS * np.log2(_COUNTS)) * (1 << 20)).astype(np.int64)
_GAINS = np.append(0, np.diff(_SUMS))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``WINDOW`` bytes, from 0 to ``_LEVELS``."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)  # equal bytes within a window
    for k in range(1, WINDOW):
        equal = data[k:] == data[:-k]
        before[k:] += equal
        after[:-k] += equal
    first = _SUMS[np.bincount(data[:WINDOW])].sum()
    change = _GAINS[before[WINDOW:]] - _GAINS[after[:-WINDOW]]
    sums = first + np.append(0, np.cumsum(change))
    return np.round(_LEVELS * (1 - sums / _SUMS[WINDOW])).astype(np.int64)


def _inside(bounds: np.ndarray, n_windows: int) -> np.ndarray:
    """Which windows lie in one text."""
    cut = np.zeros(n_windows + WINDOW + 1, np.int64)
    starts = np.unique(bounds[1:-1])  # windows from WINDOW - 1 bytes before these on reach over them
    starts = starts[starts > 0]
    np.add.at(cut, np.maximum(starts - WINDOW + 1, 0), 1)
    np.add.at(cut, starts, -1)
    return np.cumsum(cut)[:n_windows] == 0


def rarity(texts: DataFrame, text: str = "text") -> list[int]:
    """How often each level of entropy occurs in all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LEVELS + 1, np.int64)
        for _, data, bounds in pieces(batches, text):
            levels = entropy_levels(data)
            total += np.bincount(levels[_inside(bounds, len(levels))], minlength=_LEVELS + 1)
        yield pa.RecordBatch.from_pydict({"level": np.arange(_LEVELS + 1), "n": total})

    counts = texts.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    found = dict(counts.collect())  # one row for each level
    return [found.get(level, 0) for level in range(_LEVELS + 1)]


def features(data: np.ndarray, bounds: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the features of some texts, in the order of the texts.

    A text shorter than a window is one feature, an empty one has none.
    """
    order = np.lexsort((np.arange(_LEVELS + 1), counts))
    rank = np.empty(_LEVELS + 1, np.uint64)
    rank[order] = np.arange(_LEVELS + 1)
    rank[:_DULL] = _LEVELS + 1
    hasher = SubstringHasher(data)
    levels = entropy_levels(data)
    places = np.arange(len(levels))
    hashes = hasher(places, places + WINDOW)
    # The rarest window of each run: by rank, then by contents, then the first.
    key = rank[levels] << np.uint64(53) | hashes >> np.uint64(43) << np.uint64(32) | places.astype(np.uint64)
    none = np.uint64((1 << 64) - 1)
    key[~_inside(bounds, len(levels))] = none
    least = np.concatenate([np.full(_RUN - 1, none), key, np.full(_RUN - 1, none)]) if len(key) else key
    reach = 1
    while reach < _RUN and len(least):
        more = min(reach, _RUN - reach)
        least = np.minimum(least[:-more], least[more:])
        reach += more
    wins = np.bincount((least[least != none] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(key))
    at = np.flatnonzero(wins >= _WINS)
    owner, found = np.searchsorted(bounds, at, "right") - 1, hashes[at]
    length = np.diff(bounds)
    short = np.flatnonzero((length > 0) & (length < WINDOW))
    if len(short):
        owner = np.concatenate([owner, short])
        found = np.concatenate([found, hasher(bounds[short], bounds[short + 1])])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    return owner, found


def _probes(found: np.ndarray) -> np.ndarray:
    """The bits that stand for each feature."""
    draws = mix(found[:, None] + np.arange(_PROBES, dtype=np.uint64))
    return (draws % np.uint64(_FILTER_BITS)).astype(np.int64)


def _digest(found: np.ndarray, probes: np.ndarray) -> str:
    """The chained Bloom filters of a text's features, each with its number of features before it."""
    first = np.sort(np.unique(found, return_index=True)[1])
    link = np.arange(len(first)) // _FILTER_FEATURES
    n_filters = -(-len(first) // _FILTER_FEATURES)
    bits = np.zeros((n_filters, _FILTER_BITS), bool)
    bits[link[:, None], probes[first]] = True
    size = np.bincount(link, minlength=n_filters).astype(np.uint8)
    chain = np.concatenate([size[:, None], np.packbits(bits, axis=1)], axis=1)
    return base64.b64encode(zlib.compress(chain.tobytes(), 1)).decode()


def digests(data: np.ndarray, bounds: np.ndarray, counts: list[int]) -> list[str]:
    """The fingerprints of some texts."""
    owner, found = features(data, bounds, counts)
    probes = _probes(found)
    cuts = np.searchsorted(owner, np.arange(len(bounds))).tolist()
    return [_digest(found[a:b], probes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def _filters(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    chain = np.frombuffer(zlib.decompress(base64.b64decode(fingerprint)), np.uint8)
    chain = chain.reshape(-1, _FILTER_BITS // 8 + 1)
    return chain[:, 0].astype(float), np.ascontiguousarray(chain[:, 1:]).view(np.uint64)


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; equal ones are 1, and so are two of no text.

    Each filter of the shorter chain is held against the one most like it in the
    longer; filters weigh as much as they have features.
    """
    if a == b:
        return 1.0
    (size_a, bits_a), (size_b, bits_b) = sorted((_filters(a), _filters(b)), key=lambda x: len(x[0]))
    if not len(size_a):
        return 0.0
    set_a, set_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (bits_a, bits_b))
    score = np.zeros((len(size_a), len(size_b)))
    for i, own in enumerate(bits_a):
        both = np.bitwise_count(bits_b & own).sum(axis=1, dtype=np.int64)
        most = np.minimum(set_b, set_a[i])
        chance = set_b * set_a[i] / _FILTER_BITS
        floor = chance + _CHANCE_SPREAD * np.sqrt(chance * (1 - np.maximum(set_b, set_a[i]) / _FILTER_BITS))
        score[i] = np.clip((both - floor) / np.maximum(most - floor, 1), 0, 1)
    best = float(score.max(axis=1) @ size_a / size_a.sum())
    if len(size_a) == len(size_b):  # the same in both directions
        best = (best + float(score.max(axis=0) @ size_b / size_b.sum())) / 2
    return best


def fingerprint(text: str | Column, counts: list[int]) -> Column:
    """The fingerprint of a text, by the ``counts`` that ``rarity`` finds.

    Equal texts have equal fingerprints.  A null text counts as an empty one.  All
    of a text is read, however long it is; its fingerprint takes up to 344
    characters for every 160 features, or about 3,000 bytes.  A text shorter than
    a window is like no other that differs.
    """

    def compute(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, bounds in pieces([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            found.extend(digests(data, bounds, counts))
        return pa.array(found, pa.string())

    compute.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "string")(text)


def similarity(a: str | Column, b: str | Column) -> Column:
    """The ``likeness`` of two fingerprint columns."""

    def compute(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(*x) for x in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    compute.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "double")(a, b)
