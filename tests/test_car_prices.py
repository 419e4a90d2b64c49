"""Estimated car prices: close to known ones, and never learned from the car's own."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orchard.plans import cars


def _estimates(spark, specs):
    folder = tempfile.mkdtemp(prefix="cars-")
    specs.coalesce(1).write.parquet(f"{folder}/car_specs.parquet")
    return {r["car_id"]: (r["price"], r["estimate"]) for r in cars.car_price_estimates(spark, folder).collect()}


def test_estimates_are_close(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = cars.car_price_estimates(spark, folder).toPandas()
    assert len(found) == spark.read.parquet(f"{folder}/car_specs.parquet").count() and (found["estimate"] > 0).all()
    known = found.dropna(subset=["price"])
    assert len(known) >= 1000
    assert ((known["estimate"] - known["price"]).abs() / known["price"]).median() <= 0.20


def test_a_price_never_moves_its_own_estimate(spark, sf001):
    specs = spark.read.parquet(f"{sf001}/car_specs.parquet").orderBy("car_id").limit(60)
    before = _estimates(spark, specs)
    ids = sorted(before)[:2]
    for car, price in zip(ids, ("999999", "?")):
        changed = specs.withColumn("price", F.when(F.col("car_id") == car, price).otherwise(F.col("price")))
        assert _estimates(spark, changed)[car][1] == before[car][1]


@pytest.mark.parametrize("prices", [["?", " 900 ", None, "0"], ["700", "900", "-5", "1e999"], ["x", None, "?", "NaN"]])
def test_few_known_prices(spark, sf001, prices):
    specs = spark.read.parquet(f"{sf001}/car_specs.parquet").limit(1).drop("car_id", "price")
    rows = spark.createDataFrame(list(enumerate(prices)), "car_id long, price string")
    found = _estimates(spark, rows.crossJoin(specs).select("car_id", *specs.columns, "price"))
    known = {i for i, (price, _) in found.items() if price is not None}
    assert len(known) == sum(p in (" 900 ", "700", "900") for p in prices)
    for car, (_, estimate) in found.items():
        assert (estimate is not None) == bool(known - {car})
