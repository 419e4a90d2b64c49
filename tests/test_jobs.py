"""Invariants of the model and report jobs on the sf0.01 tables.

Where SQL cannot state a result (fitted models, clusters), the tests check
what must hold whatever the fit: exact closed forms, fixed points, laws
between reports, and the accuracy floors the jobs are built to reach.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.plans import campaign, cars, credit, flowers, fuel, posts


def _share(df, col, value):
    rows = df.groupBy(col).count().collect()
    total = sum(r["count"] for r in rows)
    return sum(r["count"] for r in rows if r[col] == value) / total


def test_credit_split_keeps_customers_together(spark, sf001):
    split = credit.credit_split(spark, sf001)
    sides = split.groupBy("custid").agg(F.countDistinct("split").alias("n"), F.first("split").alias("s"))
    assert sides.filter("n > 1").count() == 0
    assert abs(_share(sides, "s", "test") - 0.30) <= 0.02
    assert split.count() == split.select("line_id").distinct().count()


def test_credit_classifiers(spark, sf001):
    preds = credit.credit_classifier_predictions(spark, sf001).toPandas()
    test = preds[preds.model == "tree"]
    majority = max((test.label == 0).mean(), (test.label == 1).mean())
    for model in ("tree", "forest"):
        p = preds[preds.model == model]
        assert len(p) == len(test)
        assert (p.label == p.prediction).mean() >= majority + 0.02
    # Naive Bayes follows its closed form exactly.
    rows = credit._model_rows(spark, sf001)
    train = rows.filter("split = 'train'").select("label", F.col("abs_features").alias("v"))
    from pyspark.ml.functions import vector_to_array

    tp = train.select("label", vector_to_array("v").alias("v")).toPandas()
    x = np.stack(tp.v.to_numpy())
    n = len(tp)
    log_prior, log_theta = [], []
    for c in (0.0, 1.0):
        xc = x[tp.label.to_numpy() == c]
        s = xc.sum(axis=0)
        log_prior.append(math.log((len(xc) + 1) / (n + 2)))
        log_theta.append(np.log((s + 1) / (s.sum() + 23)))
    testp = rows.filter("split = 'test'").select("line_id", vector_to_array("abs_features").alias("v")).toPandas()
    xt = np.stack(testp.v.to_numpy())
    score = np.stack([log_prior[c] + xt @ log_theta[c] for c in (0, 1)], axis=1)
    expected = dict(zip(testp.line_id, np.where(score[:, 1] > score[:, 0], 1.0, 0.0)))
    nb = preds[preds.model == "naive_bayes"]
    assert all(expected[i] == p for i, p in zip(nb.line_id, nb.prediction))


def test_accuracy_equals_confusion_diagonal(spark, sf001):
    acc = {r.model: r for r in credit.credit_classifier_accuracy(spark, sf001).collect()}
    conf = credit.credit_confusion_matrix(spark, sf001).toPandas()
    for model, r in acc.items():
        m = conf[conf.model == model]
        assert m["count"].sum() == r.test_rows
        assert abs(m[m.label == m.prediction]["count"].sum() / r.test_rows - r.accuracy) < 1e-12


def _assert_fixed_point(z: np.ndarray, labels: np.ndarray):
    ks = sorted(set(labels))
    assert ks == list(range(len(ks)))
    centres = np.stack([z[labels == k].mean(axis=0) for k in ks])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    rounded = [tuple(round(v, 9) for v in c) for c in centres]
    assert rounded == sorted(rounded)


def test_credit_segments_are_a_fixed_point(spark, sf001):
    seg = credit.credit_segments(spark, sf001)
    scaled = credit.credit_scaled_features(spark, sf001)
    df = seg.join(scaled, "line_id").toPandas()
    z = df[credit.SEGMENT_FEATURES].to_numpy()
    _assert_fixed_point(z, df.cluster.to_numpy())
    for c in credit.SEGMENT_FEATURES:
        assert abs(df[c].mean()) < 1e-9 and abs(df[c].std(ddof=1) - 1) < 1e-9
    prof = credit.credit_segment_profiles(spark, sf001).toPandas()
    assert prof.rows.sum() == len(df)


def test_car_clusters_fixed_point_and_restore(spark, sf001):
    clusters = cars.car_clusters(spark, sf001)
    z = cars.car_zscores(spark, sf001)
    enc = cars.car_encoded_features(spark, sf001)
    df = clusters.join(z.select("car_id", *[F.col(c).alias("z_" + c) for c in cars.FEATURES]), "car_id")
    df = df.join(enc.select("car_id", *[F.col(c).alias("e_" + c) for c in cars.FEATURES]), "car_id").toPandas()
    _assert_fixed_point(df[["z_" + c for c in cars.FEATURES]].to_numpy(), df.cluster.to_numpy())
    for c in cars.FEATURES:
        assert np.allclose(df[c], df["e_" + c])
    sizes = cars.car_cluster_sizes(spark, sf001).toPandas()
    assert sizes["count"].sum() == len(df)
    centres = cars.car_cluster_centres(spark, sf001).toPandas().set_index("cluster")
    for k, g in df.groupby("cluster"):
        assert np.isclose(centres.loc[k, "hp"], g.hp.mean())


def test_fuel_regression_matches_least_squares(spark, sf001):
    rows = fuel._model_rows(spark, sf001).filter("split = 'train'").select("mpg", *fuel.FEATURES).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[fuel.FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, rows.mpg.to_numpy(), rcond=None)
    got = dict(fuel.fuel_linreg_coefficients(spark, sf001).collect())
    want = dict(zip(["intercept", *fuel.FEATURES], beta))
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k]))
    resid = rows.mpg.to_numpy() - x @ beta
    r2 = 1 - (resid**2).sum() / ((rows.mpg - rows.mpg.mean()) ** 2).sum()
    train_r2 = fuel.fuel_linreg_train_r2(spark, sf001).first()
    assert train_r2.rows == len(rows) and abs(train_r2.r2 - r2) < 1e-9
    counts = dict(fuel.fuel_split_counts(spark, sf001).collect())
    assert counts["train"] + counts["test"] == counts["all"]


def test_flower_tree(spark, sf001):
    summary = flowers.flower_tree_summary(spark, sf001).first()
    assert summary.num_classes == 3 and summary.num_features == 4
    assert 1 <= summary.depth <= 6 and summary.num_nodes % 2 == 1
    assert 2 * summary.depth + 1 <= summary.num_nodes <= 127
    acc = flowers.flower_tree_accuracy(spark, sf001).first()
    assert acc.accuracy >= 0.85
    conf = flowers.flower_confusion_named(spark, sf001).toPandas()
    assert conf["count"].sum() == acc.test_rows
    rules = flowers.flower_tree_rules(spark, sf001).toPandas()
    train_rows = flowers._fit(spark, sf001)[2].count()
    assert rules.train_rows.sum() == train_rows


def test_campaign_pca_and_forest(spark, sf001):
    var = campaign.campaign_pca_variance(spark, sf001).orderBy("component").toPandas()
    assert list(var.explained_ratio) == sorted(var.explained_ratio, reverse=True)
    assert var.explained_ratio.sum() <= 1 + 1e-9
    rows, _ = campaign._pca(spark, sf001)
    train = rows.filter("split = 'train'").select(*campaign.FEATURES).toPandas().to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(train, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    assert np.allclose(var.explained_ratio, vals[order] / vals.sum(), atol=1e-9)
    proj = campaign.campaign_pca_projection(spark, sf001)
    sample = proj.join(rows.select("line_id", *campaign.FEATURES), "line_id").limit(50).toPandas()
    x = sample[campaign.FEATURES].to_numpy()
    for k, c in enumerate(campaign.COMPONENTS):
        expected = x @ vecs[:, order[k]]
        assert np.allclose(np.abs(sample[c]), np.abs(expected), atol=1e-6)
    preds = campaign.campaign_forest_predictions(spark, sf001).toPandas()
    majority = max((preds.label == 0).mean(), (preds.label == 1).mean())
    assert (preds.label == preds.prediction).mean() >= majority - 0.01
    corr = dict(campaign.campaign_target_correlations(spark, sf001).collect())
    assert corr["balance_flag"] is None


def test_account_upsert_file_by_file(spark, sf001):
    records = credit.clean_accounts(spark, sf001, line_no=True)
    files = sorted(r[0] for r in records.select("file_name").distinct().collect())
    current = records.limit(0)
    for name in files:
        current = credit.merge_accounts(current, records.filter(F.col("file_name") == name))
    current = credit.merge_accounts(current, records.filter(F.col("file_name") == files[0]))
    once = credit.credit_account_upsert(spark, sf001)
    cols = once.columns
    assert current.select(*cols).exceptAll(once).count() == 0
    assert once.exceptAll(current.select(*cols)).count() == 0


@pytest.mark.parametrize("job", [credit.credit_feature_correlations])
def test_correlation_matrix_laws(spark, sf001, job):
    corr = job(spark, sf001).toPandas()
    assert len(corr) == 24 * 23
    pivot = {(a, b): c for a, b, c in corr.itertuples(index=False)}
    for (a, b), c in pivot.items():
        assert (c is None or math.isnan(c)) == (pivot[(b, a)] is None or math.isnan(pivot[(b, a)]))
        if c is not None and not math.isnan(c):
            assert -1 <= c <= 1 and c == pivot[(b, a)]
