"""Operators on small rows built here, with planted structure and odd rows.

Each fit must recover what was planted: an exact line, a threshold rule,
four distant blobs, a low-rank rating matrix.  Odd rows (NULL, NaN,
repeats, constant columns, ties) are mixed in where an operator must cope.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.functions.vectors import assemble, vector_to_columns
from orchard.operators.clustering import fit_kmeans
from orchard.operators.pca import explained_variance, fit_pca
from orchard.operators.scaling import fit_standardizer
from orchard.operators.split import assign_split
from orchard.operators.stats import column_profile, correlation_matrix, outcome_rate, target_correlations
from orchard.operators.upsert import latest_per_key, merge_latest


def test_kmeans_finds_four_blobs_and_numbers_them_in_order(spark):
    rng = random.Random(7)
    centres = [(0, 0), (0, 10), (10, 0), (10, 10)]
    rows = [(float(cx + rng.gauss(0, 0.3)), float(cy + rng.gauss(0, 0.3))) for cx, cy in centres for _ in range(50)]
    rows += [(5.0, 5.0)] * 3  # repeated odd rows between the blobs
    df = spark.createDataFrame(rows, "x double, y double").persist()
    clusters = fit_kmeans(df, ["x", "y"], k=4, seed=1)
    got = [tuple(round(v) for v in c) for c in clusters.centres]
    assert got == sorted(got)
    assigned = clusters.assign(df).toPandas()
    sizes = assigned.groupby("cluster").size().to_list()
    assert sorted(sizes) == [50, 50, 50, 53]
    z = assigned[["x", "y"]].to_numpy()
    means = np.stack([z[assigned.cluster == k].mean(axis=0) for k in range(4)])
    d = ((z[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(z)), assigned.cluster] <= d.min(axis=1) + 1e-9)


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 5 + [(2.0, 2.0)] * 5, "x double, y double")
    clusters = fit_kmeans(df, ["x", "y"], k=4, seed=1)
    assigned = clusters.assign(df)
    assert assigned.select("cluster").distinct().count() == 2


def test_standardizer_constant_column(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0), (None, 3.0)], "a double, c double")
    scaler = fit_standardizer(df, ["a", "c"])
    rows = df.select(scaler.zscore("a"), scaler.zscore("c"), scaler.zscore("c", constant_as_zero=True)).collect()
    assert [r[0] for r in rows] == [-1.0, 0.0, 1.0, None]
    assert [r[1] for r in rows] == [None] * 4 and [r[2] for r in rows] == [0.0] * 4
    back = df.select(scaler.restore("a", scaler.zscore("a"))).collect()
    assert [r[0] for r in back] == [1.0, 2.0, 3.0, None]


def test_correlations_with_null_nan_and_constant(spark):
    rows = [(1.0, 2.0, 5.0, 1.0), (2.0, 4.0, 5.0, None), (3.0, 6.5, 5.0, 2.0), (float("nan"), 1.0, 5.0, 3.0), (4.0, 8.0, 5.0, 3.0)]
    df = spark.createDataFrame(rows, "t double, a double, k double, n double")
    corr = dict((r[0], r[1]) for r in target_correlations(df, "t", ["t", "a", "k", "n"]).collect())
    pairs = [(1, 2), (2, 4), (3, 6.5), (4, 8)]
    x, y = np.array(pairs).T
    assert corr["t"] == 1.0 and corr["k"] is None
    assert corr["a"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert corr["n"] == pytest.approx(np.corrcoef([1, 3, 4], [1, 2, 3])[0, 1])
    matrix = correlation_matrix(df, ["t", "a", "k"]).collect()
    assert len(matrix) == 6


def test_profile_and_outcome_rate(spark):
    df = spark.createDataFrame([(1.0, "a", 1.0), (None, "a", None), (3.0, "b", 0.0)] + [(2.0, "c", 0.0)] * 7 + [(2.0, "c", 1.0)], "x double, g string, y double")
    prof = {r.column: r for r in column_profile(df, ["x"]).collect()}
    assert prof["x"].n == 10
    rates = {r.g: r for r in outcome_rate(df, {"g": F.col("g")}, "y").collect()}
    assert (rates["a"].total, rates["a"].defaults, rates["a"].per_default) == (2, 1.0, 50.0)
    assert rates["c"].per_default == 13.0
    assert rates["b"].defaults == 0.0


def test_split_is_stable_under_repartition(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = assign_split(df, ["k"], 0.3, seed=9)
    b = assign_split(df.repartition(7), ["k"], 0.3, seed=9)
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / 5000
    assert abs(share - 0.3) < 0.03
    c = assign_split(df, ["k"], 0.3, seed=10)
    assert c.exceptAll(a).count() > 0


def test_latest_per_key_ties_and_repeats(spark):
    rows = [(1, "f1", 1, 10.0), (1, "f2", 1, 20.0), (1, "f2", 1, 20.0), (2, "f1", 3, 5.0), (2, "f1", 2, 6.0)]
    df = spark.createDataFrame(rows, "k int, file_name string, line_no int, v double")
    latest = {r.k: r for r in latest_per_key(df, ["k"], ["file_name", "line_no"]).collect()}
    assert latest[1].v == 20.0 and latest[2].v == 5.0
    again = merge_latest(latest_per_key(df, ["k"], ["file_name", "line_no"]), df, ["k"], ["file_name", "line_no"])
    assert again.count() == 2


def test_pca_matches_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3)) @ np.array([[3.0, 0.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.0, 0.1]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").withColumn("features", assemble(["a", "b", "c"]))
    model = fit_pca(df, k=2)
    ratios = [r.explained_ratio for r in explained_variance(spark, model).orderBy("component").collect()]
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    assert ratios == pytest.approx(sorted(vals, reverse=True)[:2] / vals.sum())
    proj = model.transform(df).select(*vector_to_columns("pca", ["p1", "p2"])).toPandas().to_numpy()
    assert np.allclose(np.abs(proj[:, 0]), np.abs(x @ vecs[:, np.argmax(vals)]))
