"""Reproducible train/test splits by key hash.

The side of a row depends only on its key and a seed: u is the first 32 bits
of md5("<seed>:<key>") read as a fraction of 2^32, compared with the
cumulative weights.  Unlike ``randomSplit`` it does not depend on partitioning,
file order or the other rows, so reruns, reloads and other engines agree, and
all rows sharing a key land on one side.  It is a per-row expression: no
shuffle and no sampling pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(keys: Sequence[str | Column], seed: int) -> Column:
    """u in [0, 1) from md5 of the seed and the keys."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_label(keys: Sequence[str | Column], weights: Mapping[str, float], seed: int) -> Column:
    """The name of the side each row falls on, by cumulative weight."""
    total = float(sum(weights.values()))
    u = hash_fraction(keys, seed)
    expr = None
    edge = 0.0
    names = list(weights)
    for name in names[:-1]:
        edge += weights[name] / total
        expr = (F.when if expr is None else expr.when)(u < F.lit(edge), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def assign_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float,
    seed: int = 42,
    column: str = "split",
) -> DataFrame:
    """Add a ``train``/``test`` column with about ``test_share`` of keys on the test side."""
    return df.withColumn(
        column, split_label(keys, {"train": 1.0 - test_share, "test": test_share}, seed)
    )
