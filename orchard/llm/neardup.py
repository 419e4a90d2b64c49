"""Near-duplicate documents by BagMinHash signatures.

Documents are multisets of five-word shingles.  Signatures are cut into bands,
and documents that agree in a band are compared exactly, by the weighted Jaccard
similarity of their multisets.  Links between similar documents join them into
classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bag_minhash import bands, count_elements, signatures
from orchard.llm.batches import pieces, utf8
from orchard.llm.blocks import gather, pair_blocks, roots, runs
from orchard.llm.components import connected_components
from orchard.llm.hashing import shingles
from orchard.tables import table
from orchard.workspace import stored

MIN_SIMILARITY = 0.8

# Two documents with a similarity of 0.8 agree in no band once in 14,000 times.
BANDS = 24
BAND_ROWS = 5

BLOCK_ROWS = 1024
_COLUMNS = 4096  # shingles that are compared at a time


def similar(owner: np.ndarray, element: np.ndarray, count: np.ndarray, n_sets: int, threshold: float) -> np.ndarray:
    """Matrix of the pairs of multisets whose weighted Jaccard similarity reaches ``threshold``.

    Takes the distinct elements of each set and how often they occur there.
    """
    # An element that occurs c times stands for c different ones, so that the
    # sum of the lesser counts is the size of an intersection.
    times = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    owner, element = np.repeat(owner, count), np.repeat(element, count)
    size = np.bincount(owner, minlength=n_sets).astype(np.float64)
    order = np.lexsort((times, element))
    owner, element, times = owner[order], element[order], times[order]
    new = np.ones(len(owner), bool)
    new[1:] = (element[1:] != element[:-1]) | (times[1:] != times[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # the others are in no intersection
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    both = np.zeros((n_sets, n_sets))
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + _COLUMNS, _COLUMNS)) if len(column) else [0]
    for low, high in zip(cuts[:-1], cuts[1:]):
        has = np.zeros((n_sets, _COLUMNS), np.float32)
        has[owner[low:high], column[low:high] % _COLUMNS] = 1
        both += has @ has.T
    return both >= threshold * np.maximum(size[:, None] + size[None, :] - both, 1)


def near_duplicate_classes(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the least doc_id of the class) and kept (whether
    that is its own).  Equal texts are duplicates, and so are texts whose shingles
    have a similarity of ``threshold`` or more, directly or through others; case
    and punctuation do not matter to shingles.  Documents of fewer than five
    words count as one shingle.  A null text is no duplicate of any other.  Rows with
    the same doc_id and text are one document and come back as one row.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            owner, element, count = count_elements(*shingles(data, bounds))
            found = bands(signatures(owner, element, count, rows.num_rows, BANDS * BAND_ROWS), BAND_ROWS)
            some = np.bincount(owner, minlength=rows.num_rows) > 0
            lists = [x.view(np.int64) if s else [] for x, s in zip(found, some)]
            kept = [rows.column(c) for c in ("doc_id", "h1", "h2")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(lists, pa.list_(pa.int64()))], names=["doc_id", "h1", "h2", "bands"]
            )

    hashes = {"h1": F.xxhash64("text"), "h2": F.xxhash64(F.lit(1), "text")}
    signed = stored(
        docs.where("text IS NOT NULL")
        .select("doc_id", "text")
        .withColumns(hashes)
        .mapInArrow(sign, "doc_id long, h1 long, h2 long, bands array<long>"),
        "signatures",
    )
    # Equal texts go on as one.
    distinct = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    distinct = stored(distinct, "texts")
    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    # Similar documents agree in many bands; bands with the same members are compared once.
    groups = (
        members.groupBy("band")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min("band").alias("band"))
        .select("band")
    )
    keys = ["band", "low", "high"]
    blocks = stored(pair_blocks(members.join(groups, "band"), ["band"], "doc_id", BLOCK_ROWS), "bands")
    # Bands grow with the documents, so they are never broadcast.
    texts = docs.select("doc_id", "text").hint("merge")
    compared = gather(blocks.join(texts, "doc_id"), keys, "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, keys):
            ids = run.column("doc_id").to_numpy()
            multisets = count_elements(*shingles(*utf8(run.column("text").combine_chunks())))
            root = ids[roots(similar(*multisets, len(ids), threshold))]
            yield pa.RecordBatch.from_pydict({"a": ids[root != ids], "b": root[root != ids]})

    links = stored(compared.mapInArrow(compare, "a long, b long"), "links")
    classes = (
        signed.select("doc_id", "h1", "h2")
        .distinct()
        .join(distinct.select("h1", "h2", F.col("doc_id").alias("id")), ["h1", "h2"])
        .join(connected_components(links), "id", "left")
        .select("doc_id", F.coalesce("component", "id").alias("class_id"))
    )
    alone = docs.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id")).distinct()
    return classes.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def keep_one_of_each_class(docs: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, that with the least doc_id; all columns stay.

    Rows that repeat in all columns come back once.  A doc_id with several texts goes
    only if none of them is the one to keep.
    """
    classes = near_duplicate_classes(docs, threshold)
    repeated = classes.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id")
    # A null doc_id matches no class and stays.
    kept = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    several = docs.groupBy("doc_id").count().where("count > 1")
    return kept if several.isEmpty() else kept.distinct()


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))
