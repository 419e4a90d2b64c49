"""The history of keyed records: every version of a key's values, and what changed with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extend_history(
    history: DataFrame | None, records: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add later ``records`` to a ``history``, or begin one with them.

    A version is a longest run of records of one key, in the order of ``order``, that
    agree in all ``values`` (null agrees with null); a value that returns after a
    change starts a new one.  Returns for each version the key, ``version`` (from 1),
    ``first`` and ``last`` (the other columns of its first and last record), ``records``
    (how many it has), ``is_current``, ``changed`` (the values that differ from the version
    before) and the values.  Only current versions are compared with new records, which
    must come after those that the history holds.  Records without a key are left out.
    """
    others = [c for c in records.columns if c != key and c not in values and c not in order]
    place = F.struct(*order, *others)
    runs = records.where(F.col(key).isNotNull()).select(
        key,
        F.lit(None).cast("int").alias("version"),
        place.alias("first"),
        place.alias("last"),
        F.lit(1).cast("long").alias("records"),
        F.lit(None).cast("array<string>").alias("changed"),
        *values,
    )
    if history is not None:
        runs = runs.unionByName(history.where("is_current").drop("is_current"))

    whole = Window.partitionBy(key)
    so_far = whole.orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("before")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in values)))
    compared = runs.withColumn("before", F.lag(F.struct(*values)).over(whole.orderBy("first"))).withColumn(
        "changed", F.when(before.isNull(), F.coalesce("changed", F.array().cast("array<string>"))).otherwise(differing)
    )
    starts = (before.isNull() | (F.size("changed") > 0)).cast("int")
    numbered = compared.withColumns(
        {
            "version": F.coalesce(F.first("version").over(so_far), F.lit(1)) + F.sum(starts).over(so_far).cast("int") - 1,
            "is_current": F.sum(starts).over(so_far) == F.sum(starts).over(whole),
            "changed": F.when(starts == 1, F.col("changed")),
        }
    )
    versions = numbered.groupBy(key, "version", "is_current").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("records").alias("records"),
        F.first("changed", ignorenulls=True).alias("changed"),
        *(F.first(c).alias(c) for c in values),
    )
    return versions if history is None else versions.unionByName(history.where("NOT is_current"))
