"""Euclidean k-means whose result is a fixed point, with stable cluster numbers.

MLlib's k-means (k-means|| start, Lloyd iterations) does the heavy lifting.
Its last iteration may stop on a tolerance, so more Lloyd steps follow, each
one distributed pass that returns at most k small rows to the driver, until no
row changes cluster.  At that point every row is at least as near
the mean of its own cluster's members as to any other cluster's mean.
Clusters are numbered by their centres in lexicographic order (coordinates
equal to nine decimals count as tied), so the numbers do not depend on the
random start or on rounding in the means.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.vectors import assemble


@dataclass(frozen=True)
class Clusters:
    """Centres (in lexicographic order) over the named feature columns."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]

    def nearest(self) -> Column:
        """The number of the nearest centre; ties go to the lower number."""
        return nearest_centre(self.features, self.centres)

    def assign(self, df: DataFrame, column: str = "cluster") -> DataFrame:
        return df.withColumn(column, self.nearest())


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    dists = []
    for centre in centres:
        d = None
        for f, c in zip(features, centre):
            term = (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
            d = term if d is None else d + term
        dists.append(d)
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


# Coordinates equal to this many decimals count as tied when ordering
# centres, so that rounding noise in the means never decides the order.
ORDER_DECIMALS = 9


def _in_order(centres) -> list[tuple[float, ...]]:
    return sorted(
        (tuple(float(v) for v in c) for c in centres),
        key=lambda c: tuple(round(v, ORDER_DECIMALS) for v in c),
    )


def _member_means(df: DataFrame, features: Sequence[str], assignment: Column) -> list[tuple[float, ...]]:
    rows = (
        df.select(assignment.alias("_k"), *features)
        .groupBy("_k")
        .agg(*[F.avg(f).alias(f) for f in features])
        .collect()
    )
    return _in_order(tuple(r[f] for f in features) for r in rows)


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int = 4,
    seed: int = 1,
    max_iter: int = 20,
) -> Clusters:
    """Fit k-means on rows whose ``features`` are all non-NULL doubles.

    The caller should persist ``df``: it is read once by MLlib and once or
    twice per refinement step.
    """
    features = tuple(features)
    vectors = df.select(assemble(features).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(vectors)
    centres = _in_order(model.clusterCenters())
    # Each step lowers the distance to the centres, so an earlier state can only
    # come back where rounding alone moves a row between equally near centres.
    seen = set()
    while tuple(centres) not in seen:
        seen.add(tuple(centres))
        current = nearest_centre(features, centres)
        centres = _member_means(df, features, current)
        if df.filter(current != nearest_centre(features, centres)).isEmpty():
            break
    return Clusters(features, tuple(centres))
