"""What a default model relies on, and how well customers are ranked."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import vector_to_array
from orchard.operators.importance import permutation_importance

SCHEMA = "id long, label double, used double, ignored double, constant double"


def _rows(n: int) -> list[tuple]:
    pick = random.Random(5)
    rows = []
    for i in range(n):
        label = float(pick.random() < 0.3)
        rows.append((i, label, float(pick.randint(0, 6)) + 2 * label, pick.random(), 4.0))
    return rows


def _second_feature(df):
    return df.withColumn("score", vector_to_array("features")[1])


def test_one_kind_of_row(spark):
    df = spark.createDataFrame(_rows(50), SCHEMA).where("label = 0")
    for rows in (df, df.limit(0)):
        found = permutation_importance(rows, ["used", "ignored"], _second_feature, "id").collect()
        assert [tuple(r) for r in found] == [(1, "ignored", None, None), (2, "used", None, None)]
