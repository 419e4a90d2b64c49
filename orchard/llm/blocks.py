"""Comparing all members of a group with each other, however large the group is.

A group is dealt into blocks of bounded size and every pair of blocks meets in a
task's memory; pairs of members are compared there and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, keys: Sequence[str], member: str, block_rows: int) -> DataFrame:
    """Copy the rows of each group to every pair of blocks that they belong to.

    Groups are the rows of equal ``keys``; those of one row are left out.  The new
    columns ``low`` and ``high`` number the pair of blocks, and ``in_low`` says
    which of them the row is from (both, where they are the same).
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.floor((F.col("size") - 1) / block_rows) + 1
    own, other = F.col("own"), F.col("other")
    return (
        members.join(sizes, list(keys))
        .withColumn("own", F.pmod(F.xxhash64(member), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least(own, other), "high": F.greatest(own, other), "in_low": own <= other})
        .drop("size", "own", "other")
    )


def gather(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Bring the rows of equal ``keys`` together, in the order of ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, order)


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``keys`` in a sorted partition."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        values = np.stack([rows.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        start = 0
        for cut in cuts.tolist():
            yield rows.slice(start, cut - start)
            start = cut
        rest = rows.slice(start).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def roots(linked: np.ndarray) -> np.ndarray:
    """The least index that each row of a symmetric matrix of links reaches."""
    n = len(linked)
    root = np.arange(n)
    linked = linked | np.eye(n, dtype=bool)
    while True:
        least = np.where(linked, root, n).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least
