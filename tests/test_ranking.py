"""Places of rows in an order, with a value that most rows share."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.operators.ranking import number_rows
from orchard.plans.credit import equal_bands


def test_rows_are_numbered_across_tasks(spark):
    rows = spark.range(1003).select("id", F.when(F.col("id") % 3 == 0, F.col("id") / 1003).otherwise(0.5).alias("score"))
    numbered, total = number_rows(rows.repartition(5), [F.desc("score"), F.asc("id")], "place")
    found = [r.id for r in numbered.orderBy("place").collect()]
    want = sorted(rows.collect(), key=lambda r: (-r.score, r.id))
    assert total == 1003 and found == [r.id for r in want]
    assert [r.place for r in numbered.orderBy("place").collect()] == list(range(1003))

    bands = {r.id: r.band for r in equal_bands(rows, "score", "id").collect()}
    sizes = [101] * 3 + [100] * 7
    assert [bands[r.id] for r in want] == [band for band, size in enumerate(sizes, 1) for _ in range(size)]


def test_fewer_rows_than_bands_and_none(spark):
    few = spark.createDataFrame([(1, 0.2), (2, 0.9), (3, None)], "id long, score double")
    assert {r.id: r.band for r in equal_bands(few, "score", "id").collect()} == {2: 1, 1: 2, 3: 3}
    assert equal_bands(few.limit(0), "score", "id").count() == 0
