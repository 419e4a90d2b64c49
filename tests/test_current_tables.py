"""Fixed points, merges and last known values on small tables made by the tests."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from orchard.operators import clustering
from orchard.plans import credit, fuel
from orchard.tables import table


def test_clusters_are_a_fixed_point_after_many_steps(spark, monkeypatch):
    # Evenly spread values move the centres slowly; the start is made a poor one.
    class PoorStart:
        clusterCenters = staticmethod(lambda: [[0.0], [1.0], [2.0], [3.0]])

        def __init__(self, **_):
            pass

        def fit(self, _):
            return self

    monkeypatch.setattr(clustering, "KMeans", PoorStart)
    rows = spark.range(400).select((F.col("id") / 1.0).alias("x")).coalesce(1).cache()
    steps = []
    means = clustering._member_means
    monkeypatch.setattr(clustering, "_member_means", lambda *a: steps.append(1) or means(*a))
    found = clustering.fit_kmeans(rows, ["x"], k=4)
    assert len(steps) > 20
    centres = {r["cluster"]: r["c"] for r in found.assign(rows).groupBy("cluster").agg(F.avg("x").alias("c")).collect()}
    for row in found.assign(rows).collect():
        own = abs(row["x"] - centres[row["cluster"]])
        assert all(own <= abs(row["x"] - c) + 1e-9 for c in centres.values())


def test_later_unknown_values_keep_known_ones(spark, tmp_path):
    # Made-up export lines.
    rest = ",".join(["0"] * 18) + ",1"
    lines = [
        (1, "a", 1, "header"),
        (2, "a", 2, f"7,100,M,?,1,30,{rest}"),
        (3, "a", 3, f"7,100,?,2,,31,{rest}"),
        (4, "b", 2, f"7,100,,?,2,?,{rest}"),
        (5, "b", 3, f"7,n/a,F,3,3,40,{rest}"),
        (6, "b", 4, f"8,100,F,?,?,?,{rest}"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(
        f"{folder}/credit_lines.parquet"
    )
    found = {r["custid"]: tuple(r)[1:] for r in credit.credit_customer_attributes(spark, folder).collect()}
    assert found == {7: (3, 1.0, 2.0, 2.0, 31.0), 8: (1, 2.0, None, None, None)}


def test_export_profile_equals_the_table(spark, sf001):
    records = table(spark, sf001, "fuel_records")
    for row in fuel.fuel_export_profile(spark, sf001).collect():
        x = F.col(row["column"])
        good = records.where(x.isNotNull() & ~F.isnan(x))
        want = good.agg(F.count(x), F.avg(x), F.stddev(x), F.min(x), F.max(x)).first()
        assert row["n"] + row["nulls"] + row["non_finite"] == records.count()
        assert (row["n"], row["min"], row["max"]) == (want[0], want[3], want[4])
        assert abs(row["mean"] - want[1]) < 1e-9 and abs(row["stddev"] - want[2]) < 1e-9
