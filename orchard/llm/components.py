"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) with another id; the component is its least id.

    Alternates the large-star and small-star steps: each vertex ties its greater,
    then its lesser neighbours to the least vertex it knows, until nothing moves.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "low"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("low", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        large = both.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("low").alias("least"))
        small = large.join(least, "id").where("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = stored(small.union(least).distinct(), "links")
    itself = edges.select(F.col("low").alias("id"), "low").distinct()
    return edges.union(itself).withColumnRenamed("low", "component")
