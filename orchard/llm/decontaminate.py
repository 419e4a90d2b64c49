"""Finding benchmark items inside documents, however long the documents are.

The search compares MinHash signatures of word shingles.  A short item has next
to no Jaccard similarity with a long document, so items are partitioned by size
and each document is covered by overlapping windows of a size fit for each
partition: an item of up to n shingles lies within a window of 2n, and resembles
it enough to share a signature value.  Items of very few shingles resemble even the
smallest window too little, so their shingles are looked up one by one; an item
shorter than a shingle is looked up among all runs of as many words.  The items
found are verified by the exact share of their shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.batches import pieces, utf8
from orchard.llm.hashing import SHINGLE_WORDS, mix, shingles, words
from orchard.tables import table

MIN_CONTAINMENT = 0.8

# An item that fills a quarter of its window and has 0.8 of its shingles there
# is missed with a probability of one in a million.
SIGNATURE = 64

_SMALLEST = 8  # shingles in the smallest size partition; each further one doubles
_FEW = 4  # items with fewer shingles are looked up by each of them
_INDEX_BYTES = 16 << 20  # text of the items that are searched for in one pass
_SALTS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))


def _permuted(hashes: np.ndarray, k: int) -> np.ndarray:
    return (hashes ^ _SALTS[k]) * (_SALTS[k] | np.uint64(1))


class ItemIndex:
    """The items of a benchmark by size partition, ready to be looked up."""

    def __init__(self, texts: list[str | None], threshold: float):
        hashes, bounds = shingles(*utf8(pa.array(texts, pa.string())))
        self.threshold = threshold
        self.items = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        texts = pa.array(texts, pa.string())
        length = np.diff(words(*utf8(texts))[1])
        # (hashes, items) of the items of each length below a shingle's
        self.short: dict[int, tuple[np.ndarray, list[int]]] = {}
        for width in range(1, SHINGLE_WORDS):
            own = np.flatnonzero(length == width)
            if len(own):
                hashes, _ = shingles(*utf8(texts.take(pa.array(own))), width)
                order = np.argsort(hashes)
                self.short[width] = hashes[order], own[order].tolist()
                for i in own.tolist():
                    self.items[i] = np.zeros(0, np.uint64)
        few = [(x, i) for i, own in enumerate(self.items) if len(own) < _FEW for x in own.tolist()]
        few.sort()
        self.few_hashes = np.array([x for x, _ in few], np.uint64)
        self.few_items = [i for _, i in few]
        self.partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.array([max(len(x) - 1, 0) // _SMALLEST for x in self.items], np.int64)
        levels = np.array([int(s).bit_length() for s in sizes], np.int64)
        for level in np.unique(levels).tolist():
            own = [i for i in np.flatnonzero(levels == level).tolist() if len(self.items[i])]
            if own:
                least = np.array([[_permuted(self.items[i], k).min() for i in own] for k in range(SIGNATURE)])
                # A bit for the leading 16 bits of each value rules out most windows at once.
                leading = np.zeros((SIGNATURE, 1 << 16), bool)
                leading[np.arange(SIGNATURE)[:, None], (least >> np.uint64(48)).astype(np.int64)] = True
                self.partitions[level] = (np.array(own), least, leading)

    def _search_short(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for width, (wanted, items) in self.short.items():
            hashes, first = shingles(data, bounds, width)
            low, high = (np.searchsorted(wanted, hashes, side) for side in ("left", "right"))
            at = np.flatnonzero(low < high)
            owner = np.searchsorted(first, at, "right") - 1
            for text, item in sorted({(t, i) for t, a in zip(owner.tolist(), at) for i in items[low[a] : high[a]]}):
                yield text, item, 1.0

    def search(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, share of the item's shingles in the text) where that share reaches the threshold."""
        yield from self._search_short(data, bounds)
        hashes, first = shingles(data, bounds)
        if not len(hashes) or not self.partitions:
            return
        n_blocks = -(-np.diff(first) // _SMALLEST)
        owner = np.repeat(np.arange(len(n_blocks)), n_blocks)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        starts = first[owner] + place * _SMALLEST
        candidates: set[tuple[int, int]] = set()
        groups = {}
        for level in self.partitions:
            opens = np.flatnonzero((place & ((1 << level) - 1)) == 0)
            groups[level] = opens, owner[opens][1:] == owner[opens][:-1]
        for k in range(SIGNATURE):
            blocks = np.minimum.reduceat(_permuted(hashes, k), starts)
            for level, (items, least, leading) in self.partitions.items():
                opens, joined = groups[level]
                window = np.minimum.reduceat(blocks, opens)
                window[:-1] = np.where(joined, np.minimum(window[:-1], window[1:]), window[:-1])
                for w in np.flatnonzero(leading[k][(window >> np.uint64(48)).astype(np.int64)]).tolist():
                    text = int(owner[opens[w]])
                    candidates.update((text, int(i)) for i in items[least[k] == window[w]])
        if self.few_items:
            low, high = (np.searchsorted(self.few_hashes, hashes, side) for side in ("left", "right"))
            for at in np.flatnonzero(low < high).tolist():
                text = int(np.searchsorted(first, at, "right")) - 1
                candidates.update((text, i) for i in self.few_items[low[at] : high[at]])
        last, own = -1, None
        for text, item in sorted(candidates):
            if text != last:
                last, own = text, np.sort(hashes[first[text] : first[text + 1]])
            wanted = self.items[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float((own[at] == wanted).mean())
            if share >= self.threshold:
                yield text, item, share


def _indexes(benchmark: DataFrame, threshold: float) -> Iterator[tuple[list, ItemIndex]]:
    """(item ids, index) of parts of the benchmark that are small enough to broadcast."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // _INDEX_BYTES + 1
    for part in range(n_parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        yield [r["item_id"] for r in own], ItemIndex([r["text"] for r in own], threshold)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Benchmark items (item_id, text) that documents (doc_id, text) contain.

    Returns doc_id, item_id and containment, the share of the item's distinct
    five-word shingles that the document has, for every pair with at least
    ``threshold``.  Words are compared without case and punctuation.  Null and
    empty texts match nothing; an item of fewer than five words is found where its
    words follow each other.  Repeated rows repeat their matches.
    """
    spark = docs.sparkSession
    kind = dict(benchmark.dtypes)["item_id"]
    found = None
    for ids, index in _indexes(benchmark, threshold):
        shared = spark.sparkContext.broadcast((ids, index))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            item_ids, items = shared.value
            for rows, data, bounds in pieces(batches):
                hits = list(items.search(data, bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array([t for t, _, _ in hits], pa.int64())),
                        pa.array([item_ids[i] for _, i, _ in hits], _ARROW[kind]),
                        pa.array([share for _, _, share in hits], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "containment"],
                )

        part = docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, item_id {kind}, containment double")
        found = part if found is None else found.union(part)
    return found


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay."""
    for _, index in _indexes(benchmark, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, bounds in pieces(batches):
                keep = np.ones(rows.num_rows, bool)
                keep[[text for text, _, _ in shared.value.search(data, bounds)]] = False
                yield rows.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item in every document."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
