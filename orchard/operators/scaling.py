"""Standardizing columns with their mean and sample deviation, and undoing it.

``fit_standardizer`` runs one global aggregation and keeps the few resulting
numbers (a mean and a deviation per column) on the driver; applying them is a
per-row expression with literals, so no join and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Standardizer:
    """Per column (mean, sample deviation); a deviation may be NULL or 0 for constant columns."""

    stats: dict[str, tuple[float | None, float | None]]

    def zscore(self, c: str, constant_as_zero: bool = False, source: Column | None = None) -> Column:
        """(x − mean) / deviation.  A constant column gives NULL, or 0.0 when asked."""
        mean, sd = self.stats[c]
        x = (F.col(c) if source is None else source).cast("double")
        if sd is None or sd == 0.0 or mean is None:
            if constant_as_zero:
                return F.when(x.isNotNull(), F.lit(0.0))
            return F.lit(None).cast("double")
        return (x - F.lit(mean)) / F.lit(sd)

    def restore(self, c: str, z: Column | None = None) -> Column:
        """z × deviation + mean, back in original units (a constant column gives its mean)."""
        mean, sd = self.stats[c]
        z = (F.col(c) if z is None else z).cast("double")
        return z * F.lit(sd or 0.0) + F.lit(mean)

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None, constant_as_zero: bool = False) -> DataFrame:
        cols = list(self.stats) if cols is None else cols
        return df.withColumns({c: self.zscore(c, constant_as_zero) for c in cols})

    def inverse(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        cols = list(self.stats) if cols is None else cols
        return df.withColumns({c: self.restore(c) for c in cols})


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> Standardizer:
    """Mean and sample standard deviation of each column over its non-NULL values."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    return Standardizer({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)})
