"""Removing long byte strings that repeat earlier text, by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier,
in a document before or further up in its own.  Sorting the suffixes at all
bytes of a corpus would multiply its size, so the work is done in two sorts.

First, suffixes that start at anchors are sorted.  The anchor of a string is the
place of its least hash of ``ANCHOR`` bytes, so equal strings have their anchors
at equal places, and a text has about one anchor for every 27 bytes.  The strings
of a text that share an anchor form a stretch.  A stretch that equals the one
before it in the order repeats as a whole.  One that is the first of its kind is
contested if a different stretch has the same bytes at its anchor; that happens
at the ends of repeated passages.

Second, the suffixes at every byte of the contested stretches are sorted, and
each is compared with the one before it.

Both sorts range-partition the suffixes by sampled splitters, by their leading
bytes first and their place last.  Equal suffixes may so lie in several
partitions, and no passage fills one, however frequent it is; neighbours are
compared across the borders of partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.batches import pieces
from orchard.llm.hashing import SubstringHasher, mix
from orchard.tables import table
from orchard.workspace import stored

LENGTH = 100
ANCHOR = 48


_ORDER = ["lead", "whole", "doc_id", "place"]
_SUFFIXES = "lead long, whole long, doc_id long, place long"
_SIZE_BITS = 16  # a place is a start and a size in bytes


def leading(data: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers that sort like the 4 bytes from each place on, and then by a hash of more of them."""
    value = np.zeros(len(at), np.uint64)
    for k in range(4):
        value = (value << np.uint64(8)) | data[at + k]
    return ((value << np.uint64(32) | hashes >> np.uint64(32)) ^ np.uint64(1 << 63)).view(np.int64)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The stretches of all texts: text number, place, and the two numbers that they are sorted by.

    ``lead`` stands for the bytes at the anchor, and ``whole`` for the stretch and
    the anchor's place in it.
    """
    hasher = SubstringHasher(data)
    places = np.arange(max(len(data) - ANCHOR + 1, 0))
    hashes = hasher(places, places + ANCHOR)
    # The leftmost least hash within each string, by doubling the reach.
    least = (hashes & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
    reach, width = 1, length - ANCHOR + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    n_strings = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(n_strings)), n_strings)
    at = np.arange(len(text)) + np.repeat(bounds[:-1] - np.cumsum(n_strings) + n_strings, n_strings)
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    start, anchor, text = at[first], anchor[first], text[first]
    size = np.diff(np.append(first, len(at))) + length - 1
    return {
        "text": text,
        "place": (start - bounds[text] << _SIZE_BITS) + size,
        "lead": leading(data, anchor, mix(hashes[anchor])),
        "whole": mix(hasher(start, start + size) + (anchor - start).astype(np.uint64)).view(np.int64),
    }


def _sorted_suffixes(suffixes: DataFrame) -> DataFrame:
    return suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)


def _bucket(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray, np.ndarray]:
    """A partition's rows, and where their ``lead`` and their whole suffix differ from the row before."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return None, np.zeros(0, bool), np.zeros(0, bool)
    rows = pa.Table.from_batches(parts)
    lead, whole = rows.column("lead").to_numpy(), rows.column("whole").to_numpy()
    new_lead = np.ones(len(lead), bool)
    new_lead[1:] = lead[1:] != lead[:-1]
    new = new_lead.copy()
    new[1:] |= whole[1:] != whole[:-1]
    return rows, new_lead, new


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, place, contested) of the stretches that repeat or are contested."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            found = stretches(data, bounds, length)
            found["doc_id"] = rows.column("doc_id").take(pa.array(found.pop("text")))
            yield pa.RecordBatch.from_pydict({c: found[c] for c in _ORDER})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, new_lead, new = _bucket(batches)
        if rows is None:
            return
        group = np.cumsum(new_lead) - 1
        several = np.bincount(group, new) > 1
        several[[0, -1]] = True  # these may go on in the partitions beside this one
        contested = new & several[group]
        some = pa.array(contested | ~new)
        yield from (
            rows.select(["doc_id", "place"]).append_column("contested", pa.array(contested)).filter(some).to_batches()
        )

    suffixes = _sorted_suffixes(docs.mapInArrow(cut, _SUFFIXES))
    return suffixes.mapInArrow(compare, "doc_id long, place long, contested boolean")


def _find_strings(docs: DataFrame, contested: DataFrame, length: int) -> DataFrame:
    """(doc_id, place) of the strings in contested stretches that repeat earlier ones."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            places = rows.column("places")
            text = np.repeat(np.arange(rows.num_rows), pc.fill_null(pc.list_value_length(places), 0))
            place = places.flatten().to_numpy()
            n_strings = (place & ((1 << _SIZE_BITS) - 1)) - length + 1
            start = np.repeat((place >> _SIZE_BITS) - np.cumsum(n_strings) + n_strings, n_strings)
            text, start = np.repeat(text, n_strings), start + np.arange(len(start))
            at = start + bounds[text]
            hashes = SubstringHasher(data)(at, at + length)
            suffix = {
                "lead": leading(data, at, mix(hashes ^ np.uint64(length))),
                "whole": hashes.view(np.int64),
                "doc_id": rows.column("doc_id").take(pa.array(text)),
                "place": (start << _SIZE_BITS) + length,
            }
            yield pa.RecordBatch.from_pydict(suffix)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, _, new = _bucket(batches)
        if rows is None:
            return
        # The first row may repeat the last one of an earlier partition: both are marked.
        border = np.zeros(len(new), np.int8)
        border[-1], border[0] = 2, 1
        marked = rows.append_column("repeated", pa.array(~new)).append_column("border", pa.array(border))
        yield from marked.filter(pa.array(~new | (border > 0))).to_batches()

    places = contested.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    strings = docs.join(places, "doc_id", "left").mapInArrow(expand, _SUFFIXES)
    marked = _sorted_suffixes(strings).mapInArrow(compare, f"{_SUFFIXES}, repeated boolean, border byte")
    # At most two rows for each partition.
    before = Window.orderBy(*_ORDER)
    borders = marked.where("border > 0").withColumn(
        "repeated",
        F.col("repeated")
        | F.coalesce(
            (F.lag("lead").over(before) == F.col("lead")) & (F.lag("whole").over(before) == F.col("whole")),
            F.lit(False),
        ),
    )
    return marked.where("border = 0").union(borders).where("repeated").select("doc_id", "place")


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove what repeats earlier text from each text of ``docs`` (doc_id, text).

    Texts are taken as UTF-8 bytes, a null text as none.  Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes), kept_sha256 and kept, the bytes
    that stay.  Which strings repeat is judged on the texts as they are given.
    Documents come in the order of doc_id, which should be unique.
    """
    docs = docs.select("doc_id", "text")
    found = stored(_find_stretches(docs, length), "stretches")
    # Both joins below read one exchange of the texts.
    by_id = docs.repartition("doc_id")
    strings = _find_strings(by_id, found.where("contested"), length)
    repeated = found.where("NOT contested").select("doc_id", "place").union(strings)
    places = repeated.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            places = rows.column("places")
            text = np.repeat(np.arange(rows.num_rows), pc.fill_null(pc.list_value_length(places), 0))
            place = places.flatten().to_numpy()
            start = (place >> _SIZE_BITS) + bounds[text]
            depth = np.bincount(start, minlength=len(data) + 1)
            depth -= np.bincount(start + (place & ((1 << _SIZE_BITS) - 1)), minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[bounds[:-1][np.diff(bounds) > 0]] = gone[bounds[:-1][np.diff(bounds) > 0]]
            n_gone, n_opens = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id"),
                    "n_bytes": np.diff(bounds),
                    "n_removed": np.diff(n_gone),
                    "n_spans": np.diff(n_opens),
                    "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    return by_id.join(places, "doc_id", "left").mapInArrow(remove, _RESULT)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")
