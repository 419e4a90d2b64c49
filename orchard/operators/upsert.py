"""Keeping one current record per key, where a later record revises an earlier one.

``latest_per_key`` is one grouped aggregation with ``max_by``; it combines
partial results on the map side, so a key repeated across a third of the
input still costs each task one buffer per key.  ``merge_latest`` is the
upsert: merging a batch into a current table replaces existing keys and
inserts new ones, and merging the same batch again changes nothing.
``CurrentTable`` keeps such a table on shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.store import add_version, find


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key, all columns kept.

    Exact duplicate rows collapse; the result does not depend on row order.
    """
    values = [c for c in df.columns if c not in keys]
    # The ordering tuple, followed by every value, makes ties between
    # different rows resolve the same way on every run.
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    best = F.max_by(F.struct(*[F.col(c) for c in values]), rank)
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def merge_latest(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``current``: newer records win, new keys are inserted."""
    return latest_per_key(current.unionByName(updates), keys, order).select(*current.columns)


class CurrentTable:
    """A named table of current records under the shared folder, which any session can open by its name.

    Every merge writes the next version, and readers of an earlier one keep it.  A merge
    that fails leaves the table as it was.  Merges into one table run one after another.
    """

    def __init__(self, spark: SparkSession, purpose: str, name: object, keys: Sequence[str], order: Sequence[str]):
        self._spark, self._purpose, self._name = spark, purpose, name
        self._keys, self._order = keys, order

    def rows(self) -> DataFrame | None:
        """The last version, or None before the first merge."""
        folder = find(self._spark, self._purpose, self._name)
        return folder and self._spark.read.parquet(folder)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` and return the stored table."""
        current = self.rows()
        if current is None:
            merged = latest_per_key(batch, self._keys, self._order)
        else:
            merged = merge_latest(current, batch, self._keys, self._order)
        return add_version(self._spark, self._purpose, self._name, merged)
