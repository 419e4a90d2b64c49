"""How far the values of each group of rows have shifted from those of all other groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.workspace import stored

_PART_ROWS = 100_000  # values that a task sorts at once

def _greatest_differences(counts: DataFrame) -> DataFrame:
    """(group, column, drift) from ``counts`` (group, column, value, k: rows of the group with the value).

    Both shares only change at values, and between two values of a group only that of
    the others grows.  So the greatest difference lies at a value of the group
    or just before one.  Values are dealt by ranges and added up within each;
    sums of whole ranges then say how many values lie before it.  The number of
    ranges grows with that of the values, so that a task's memory does not.
    """
    n_parts = counts.count() // _PART_ROWS + 8
    dealt = counts.repartitionByRange(n_parts, "column", "value").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "value-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def before(keys: list[str], name: str) -> DataFrame:
        sums = dealt.groupBy("part", *keys).agg(F.sum("k").alias("k"))
        return sums.select(
            F.col("part").alias(f"{name}_part"),
            *[F.col(c).alias(f"{name}_{c}") for c in keys],
            F.coalesce(F.sum("k").over(earlier.partitionBy(*keys)), F.lit(0)).alias(f"{name}_before"),
            F.sum("k").over(Window.partitionBy(*keys)).alias(f"{name}_total"),
        )

    own, every = before(["column", "group"], "own"), before(["column"], "all")
    same_part = (F.col("own_part") == F.col("all_part")) & (F.col("own_column") == F.col("all_column"))
    carried = ["own_before", "own_total", "all_before", "all_total"]
    starts = own.join(every, same_part).select(
        F.col("own_part").alias("part"), F.col("own_column").alias("column"), F.col("own_group").alias("group"), *carried
    )
    # The sums travel as one more row of each group and range: a join would move and sort all values again.
    rows = dealt.unionByName(starts, allowMissingColumns=True).repartition(2 * n_parts, "part", "column")
    here = Window.partitionBy("part", "column")
    of_group = Window.partitionBy("part", "column", "group")
    joined = rows.select(
        "part", "column", "group", "value", "k",
        *[F.max(c).over(of_group).alias(c) for c in carried],
        F.sum("k").over(of_group.orderBy("value")).alias("own_k"),
        F.sum("k").over(here.orderBy("value")).alias("all_k"),
        F.sum("k").over(Window.partitionBy("part", "column", "value")).alias("same_k"),
    ).where("value IS NOT NULL")
    own, every = F.col("own_before") + F.col("own_k"), F.col("all_before") + F.col("all_k")
    others = F.col("all_total") - F.col("own_total")

    def difference(own_rows, all_rows):
        return F.abs(own_rows / F.col("own_total") - F.try_divide(all_rows - own_rows, others))

    at, just_before = difference(own, every), difference(own - F.col("k"), every - F.col("same_k"))
    return joined.groupBy("group", "column").agg(F.max(F.greatest(at, just_before)).alias("drift"))


def value_drift(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Compare each group's values with those of all other groups, column by column.

    One row for each group and column: ``n`` values that are neither NULL nor NaN,
    ``missing`` other rows, and ``drift``, the greatest difference between the share of
    these values that are at most x and that share in all other groups, over all x
    (the two-sample Kolmogorov-Smirnov statistic).  It is NULL if either side has no values.
    Rows whose group is NULL are a group of their own.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    value = F.when(~F.isnan("cell.value"), F.col("cell.value"))
    dealt = df.select(group, *cols).repartition(df.count() * len(cols) // (10 * _PART_ROWS) + 8, group, *cols)
    counts = stored(
        dealt.select(F.col(group).alias("group"), F.explode(values).alias("cell"))
        .groupBy("group", F.col("cell.column").alias("column"), value.alias("value"))
        .agg(F.count("*").alias("k")),
        "group-values",
    )
    none = F.lit(None)
    sizes = counts.groupBy("group", "column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("k"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("k"))), F.lit(0)).alias("missing"),
        none.cast("double").alias("drift"),
    )
    drift = _greatest_differences(counts.where("value IS NOT NULL")).select(
        "group", "column", none.cast("long").alias("n"), none.cast("long").alias("missing"), "drift"
    )
    # A union keeps groups named NULL and columns without values, which a join would lose.
    return (
        sizes.union(drift)
        .groupBy(F.col("group").alias(group), "column")
        .agg(F.max("n").alias("n"), F.max("missing").alias("missing"), F.max("drift").alias("drift"))
    )
