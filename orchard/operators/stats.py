"""Column profiles, grouped outcome rates and Pearson correlations.

Each report is one aggregation pass: partial aggregates are combined on the
map side, so even a single group holding a third of all rows costs one small
buffer per task, never one task holding the group.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import round_half_up


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _long(df: DataFrame, entries: list[Column]) -> DataFrame:
    """One row per (input row, entry): unpivots without widening the aggregation."""
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_profile(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """One row per column: non-NULL count, mean and sample standard deviation (n − 1).

    The deviation is NULL when fewer than two values are present, the mean when
    none are.  Columns are unpivoted and aggregated by name, so the plan stays
    small however many columns there are; partial aggregates keep the shuffle
    at one buffer per column per task.
    """
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("x")) for c in cols]
    return _long(df, entries).groupBy(name).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")
    )


_PAIR_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
_PAIR_ENDS = ["least_x", "most_x", "least_y", "most_y"]


def _pair_sums(values: np.ndarray) -> np.ndarray:
    """What the correlation of each pair of columns needs, over the rows where both are present.

    Ten matrices, in the order of ``_PAIR_SUMS`` and ``_PAIR_ENDS``.
    """
    there = ~np.isnan(values)
    known, one = np.where(there, values, 0.0), there.astype(float)
    x, xx = known.T @ one, (known * known).T @ one

    def least_of(values: np.ndarray) -> np.ndarray:
        own = [np.where(there & other[:, None], values, np.inf).min(axis=0, initial=np.inf) for other in there.T]
        return np.stack(own, axis=1)

    least, most = least_of(values), -least_of(-values)
    return np.stack([one.T @ one, x, x.T, xx, xx.T, known.T @ known, least, most, least.T, most.T])


def _pair_correlations(df: DataFrame, cols: Sequence[str], target: str | None = None) -> DataFrame:
    """(a, b, corr) from one pass over ``df``: every pair a < b, or ``target`` with each column.

    Every task adds up the sums and products of all pairs as matrices and sends one
    row for each pair.  Values are taken from their column's mean, so that large ones lose no
    digits.  A column paired with itself is exactly 1.0, or NULL when it is constant.
    """
    n = len(cols)
    t = None if target is None else list(cols).index(target)
    wanted = [(i, j) for i in range(n) for j in range(n) if (i < j if t is None else i == t)]
    pairs = np.array(wanted, np.int32).reshape(-1, 2)
    values = df.select(*(F.col(c).cast("double").alias(f"v{k}") for k, c in enumerate(cols)))
    present = [F.when(_present(F.col(c)), F.col(c)) for c in values.columns]
    means = [m if m is not None and np.isfinite(m) else 0.0 for m in values.agg(*map(F.avg, present)).first()]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _pair_sums(np.zeros((0, n)))
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in range(n)]
            new = _pair_sums(np.stack(columns, axis=1) - means)
            total[:6] += new[:6]
            total[[6, 8]] = np.minimum(total[[6, 8]], new[[6, 8]])
            total[[7, 9]] = np.maximum(total[[7, 9]], new[[7, 9]])
        own = dict(zip([*_PAIR_SUMS, *_PAIR_ENDS], total[:, pairs[:, 0], pairs[:, 1]]))
        yield pa.RecordBatch.from_pydict({"i": pairs[:, 0], "j": pairs[:, 1], **own})

    schema = "i int, j int, " + ", ".join(f"{c} double" for c in [*_PAIR_SUMS, *_PAIR_ENDS])
    ends = [(F.min if c.startswith("least") else F.max)(c).alias(c) for c in _PAIR_ENDS]
    sums = values.mapInArrow(add_up, schema).groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in _PAIR_SUMS), *ends)
    spread = F.sqrt(F.expr("(xx - x * x / n) * (yy - y * y / n)"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.expr("xy - x * y / n"), spread)))
    varies = F.expr("n >= 2 AND least_x < most_x AND least_y < most_y")
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(
        F.element_at(names, F.col("i") + 1).alias("a"),
        F.element_at(names, F.col("j") + 1).alias("b"),
        F.when(varies, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(corr)).alias("corr"),
    )


def target_correlations(
    df: DataFrame, target: str, cols: Sequence[str], name: str = "column"
) -> DataFrame:
    """Correlation of ``target`` with each listed column, as rows (name, corr).

    The target with itself is exactly 1.0 (NULL when it is constant).
    """
    wanted = list(cols)
    cols = wanted if target in wanted else [target, *wanted]
    out = _pair_correlations(df.select(*cols), cols, target=target)
    return out.filter(F.col("b").isin(wanted)).select(F.col("b").alias(name), "corr")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation of every ordered pair of different columns, as (column_a, column_b, corr).

    Each unordered pair is aggregated once and emitted in both orders, so the
    result is symmetric by construction.
    """
    unordered = _pair_correlations(df.select(*cols), cols)
    both_orders = F.array(
        F.struct(F.col("a").alias("column_a"), F.col("b").alias("column_b"), F.col("corr")),
        F.struct(F.col("b").alias("column_a"), F.col("a").alias("column_b"), F.col("corr")),
    )
    return unordered.select(F.explode(both_orders).alias("r")).select("r.*")


def outcome_rate(
    df: DataFrame,
    by: Mapping[str, Column],
    outcome: str,
    total: str = "total",
    positives: str = "defaults",
    percent: str = "per_default",
) -> DataFrame:
    """Per group: all rows, the sum of the outcome, and its whole percentage.

    The row count includes rows whose outcome is NULL; the sum skips them and
    is NULL when none are present.  The percentage rounds ties away from zero.
    """
    grouped = df.groupBy(*[c.alias(n) for n, c in by.items()]).agg(
        F.count(F.lit(1)).alias(total),
        F.sum(F.col(outcome).cast("double")).alias(positives),
    )
    return grouped.withColumn(
        percent, round_half_up(F.try_divide(F.col(positives) * 100.0, F.col(total)))
    )
