"""Grouping spelling variants: words that differ by one letter, found by pivotal bigrams.

Of every word, two disjoint bigrams that few words have are its pivots.  One
edit leaves a pivot and all of the word on one side of it as they were: the beginning
up to the first pivot, if the edit comes after it, or else the end from the second
pivot on.  That side ends (or begins) with a rare bigram in both words.  So each word
is indexed by its two sides, and looked up by the sides that end or begin with any of
its own rarest bigrams.  Words that meet there are compared, unless they have too many
different bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.batches import pieces
from orchard.llm.hashing import SubstringHasher, mix
from orchard.workspace import stored

MIN_CHARS = 7
MIN_COUNT = 2
MIN_RATIO = 10  # a word's form is so many times as frequent as the word

_BUCKETS = 1 << 16  # bigrams are told apart by so many hashes
_PREFIX = 3  # bigrams that always hold two disjoint ones


class Bigrams:
    """The bigrams of some words: where each begins and ends in bytes, and its word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(chars, bounds)
        self.count = np.maximum(np.diff(first) - 1, 0)
        self.first = np.cumsum(self.count) - self.count
        self.owner = np.repeat(np.arange(len(self.count)), self.count)
        at = np.arange(len(self.owner)) + np.repeat(first[:-1] - self.first, self.count)
        self.hasher = SubstringHasher(data)
        self.start, self.end = chars[at], chars[at + 2]
        self.bucket = (self.hasher(self.start, self.end) % np.uint64(_BUCKETS)).astype(np.int64)


def pivots(grams: Bigrams, cost: np.ndarray) -> np.ndarray:
    """The two disjoint bigrams of each word (row) whose costs add up to the least.

    Goes through the places of all words at once and keeps, for each word, the
    cheapest bigram so far that ends before the place, and the best pair.
    """
    n = len(grams.count)
    left, pair = np.full(n, -1), np.full((n, 2), -1)
    left_cost, pair_cost = np.full(n, np.inf), np.full(n, np.inf)
    place, own = 2, np.flatnonzero(grams.count > 2)
    while len(own):
        at = grams.first[own] + place
        cheaper = cost[at - 2] < left_cost[own]
        left[own[cheaper]], left_cost[own[cheaper]] = at[cheaper] - 2, cost[at - 2][cheaper]
        total = left_cost[own] + cost[at]
        better = total < pair_cost[own]
        pair[own[better]] = np.stack([left[own[better]], at[better]], axis=1)
        pair_cost[own[better]] = total[better]
        place += 1
        own = own[grams.count[own] > place]
    return pair


def _frequencies(words: DataFrame) -> np.ndarray:
    """How often each bigram occurs in the words, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for _, data, bounds in pieces(batches, "word"):
            total += np.bincount(Bigrams(data, bounds).bucket, minlength=_BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    counts = words.select("word").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(_BUCKETS, np.int64)
    for bucket, n in counts.collect():  # at most _BUCKETS rows
        total[bucket] = n
    return total


def _index(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with the sides that each is found by and those it looks up.

    ``reach`` is the rank up to which a word's bigrams count as its rarest, and
    ``held`` has a bit for each of its bigrams.
    """
    frequency = words.sparkSession.sparkContext.broadcast(_frequencies(words))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches, "word"):
            grams = Bigrams(data, bounds)
            # All words rank bigrams alike: rare ones first.
            rank = frequency.value[grams.bucket] * _BUCKETS + grams.bucket
            order = np.lexsort((rank, grams.owner))
            reach = rank[order[grams.first + _PREFIX - 1]]
            rare = rank <= reach[grams.owner]
            pair = pivots(grams, np.where(rare, frequency.value[grams.bucket], np.inf))
            head = grams.hasher(bounds[grams.owner], grams.end)
            tail = mix(grams.hasher(grams.start, bounds[grams.owner + 1]))
            bits = np.uint64(1) << (grams.bucket % 64).astype(np.uint64)
            held = np.bitwise_or.reduceat(bits, grams.first).view(np.int64)
            found_by = np.stack([head[pair[:, 0]], tail[pair[:, 1]]], axis=1).view(np.int64)
            rare = np.flatnonzero(rare)
            looks_up = np.stack([head[rare], tail[rare]], axis=1).view(np.int64).ravel()
            cuts = 2 * np.searchsorted(grams.owner[rare], np.arange(rows.num_rows + 1))
            lists = [
                pa.ListArray.from_arrays(pa.array(2 * np.arange(rows.num_rows + 1), pa.int32()), found_by.ravel()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), looks_up),
            ]
            columns = [rows.column("word"), rows.column("n"), pa.array(reach), pa.array(held), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "reach", "held", "found_by", "looks_up"])

    schema = "word string, n long, reach long, held long, found_by array<long>, looks_up array<long>"
    return words.mapInArrow(sides, schema)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words (word, n) that one inserted, deleted or replaced letter turns into another.

    Words are distinct and have at least four code points.  Every pair comes in both orders.
    """
    index = stored(_index(words), "word-index")
    own = index.select("word", "n", "reach", "held", F.explode("found_by").alias("side"))
    other = index.select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.col("reach").alias("other_reach"),
        F.col("held").alias("other_held"),
        F.explode("looks_up").alias("side"),
    )
    # A pivot that the edit spares is among the rarest bigrams of the word where these reach further.
    # One edit takes away two bigrams at most and brings two at most.
    likely = "reach <= other_reach AND bit_count(held ^ other_held) <= 4"
    met = own.join(other, "side").where(f"{likely} AND levenshtein(word, other, 1) = 1")
    both = F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return met.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words (word, form): the last form that following forms leads to."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of ``words``, a table with a row for each occurrence of a ``word``.

    Returns a row for every word of at least ``MIN_CHARS`` code points that occurs
    ``MIN_COUNT`` times or more:

    - word; n, how often it occurs; n_near, how many other such words are one letter away
    - form, the most frequent of these (of equals the first in code-point order), if it
      occurs at least ``MIN_RATIO`` times as often as the word, or else null; form_n, its n
    - root, what following forms leads to in the end; the word itself if it has no form

    Case counts, and null words are left out.  Other columns play no part.  No words give no rows.
    """
    long = words.where(F.length("word") >= MIN_CHARS)
    counts = stored(long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT), "words")
    most = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    frequent = -F.col("most.less") >= MIN_RATIO * F.col("n")
    found = stored(
        counts.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("most.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("most.less")).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
