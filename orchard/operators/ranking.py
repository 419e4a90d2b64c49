"""Numbering all rows of a table in one order, without bringing them to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.workspace import stored


def number_rows(df: DataFrame, order: Sequence[Column | str], place: str) -> tuple[DataFrame, int]:
    """``df`` with each row's ``place`` (from 0) in the given order, and the number of rows.

    The rows are dealt by ranges of the whole order, so that equal leading values may
    spread over many tasks, and numbered within each; one count for each task then
    says where its rows begin.  Rows that are equal in all of ``order`` come in any order.
    """
    placed = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
        "numbered-rows",
    )
    parts = placed.groupBy("_part").agg(F.min("_row"), F.count("*")).orderBy("_part").collect()
    *before, total = accumulate((count for _, _, count in parts), initial=0)
    shifts = [(part, start - row) for (part, row, _), start in zip(parts, before)]
    shifts = df.sparkSession.createDataFrame(shifts, "_part int, _shift long")
    numbered = placed.join(F.broadcast(shifts), "_part").withColumn(place, F.col("_row") + F.col("_shift"))
    return numbered.select(*df.columns, place), total
