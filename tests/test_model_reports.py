"""Reports of fitted models obey the laws that tie them to each other."""

from __future__ import annotations

import math

import pytest

from orchard.plans import campaign, credit, fuel, posts
from orchard.tables import table


@pytest.mark.parametrize(
    ("confusion", "accuracy", "model"),
    [
        (campaign.campaign_confusion_matrix, campaign.campaign_forest_accuracy, None),
        (credit.credit_confusion_matrix, credit.credit_classifier_accuracy, "model"),
    ],
)
def test_confusion_counts_agree_with_accuracy(spark, sf0001, confusion, accuracy, model):
    cells = [r.asDict() for r in confusion(spark, sf0001).collect()]
    for row in accuracy(spark, sf0001).collect():
        own = [c for c in cells if model is None or c[model] == row[model]]
        right = sum(c["count"] for c in own if c["label"] == c["prediction"])
        assert sum(c["count"] for c in own) == row["test_rows"]
        assert math.isclose(right / row["test_rows"], row["accuracy"])


def test_quarantine_holds_what_the_audit_drops(spark, sf0001):
    dropped = {r["file_name"]: r["dropped_records"] for r in credit.credit_read_audit(spark, sf0001).collect()}
    found = credit.credit_quarantine(spark, sf0001).groupBy("file_name").count().collect()
    assert {r[0]: r[1] for r in found} == {name: n for name, n in dropped.items() if n}


def test_test_error_follows_from_the_predictions(spark, sf0001):
    rows = fuel.fuel_linreg_predictions(spark, sf0001).toPandas()
    label, prediction = rows["mpg"], rows["prediction"]
    r2 = 1 - ((label - prediction) ** 2).sum() / ((label - label.mean()) ** 2).sum()
    assert math.isclose(fuel.fuel_linreg_test_r2(spark, sf0001).first()["r2"], r2, rel_tol=1e-9)


def test_risk_bands_have_equal_sizes_and_find_defaults(spark, sf001):
    scores = credit.credit_risk_scores(spark, sf001).toPandas()
    ordered = scores.sort_values(["probability", "custid"], ascending=[False, True])
    assert ordered["band"].is_monotonic_increasing
    sizes = scores["band"].value_counts().sort_index().tolist()
    assert len(sizes) == 10 and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    known = scores.dropna(subset=["defaulted"])
    rate = known["defaulted"].mean()
    assert known.loc[known["band"] == 1, "defaulted"].mean() >= 2.5 * rate
    assert abs(known["probability"].mean() - rate) < 0.03


def test_streamed_posts_are_all_but_the_training_posts(spark, sf0001):
    found = posts.post_stream_sentiment(spark, sf0001).toPandas()
    rows = table(spark, sf0001, "posts").select("post_id", "sentiment").toPandas()
    held_out = set(posts.post_sentiment_predictions(spark, sf0001).toPandas()["post_id"])
    unlabelled = set(rows.loc[rows["sentiment"].isna(), "post_id"])
    assert not found["post_id"].duplicated().any()
    assert set(found["post_id"]) == held_out | unlabelled
    known = found.dropna(subset=["sentiment"])
    assert (known["sentiment"] == known["prediction"]).mean() > 0.8


def credit_training_rows(spark, folder):
    """The complete credit records on the training side."""
    sides = credit.credit_split(spark, folder).select("line_id", "split")
    records = credit.clean_accounts(spark, folder).join(sides, "line_id")
    return records.where("split = 'train'").dropna(subset=credit.VALUES)


@pytest.mark.parametrize(
    ("rules", "inputs"),
    [
        (credit.credit_tree_rules, credit_training_rows),
        (campaign.campaign_forest_rules, None),
    ],
)
def test_every_training_row_reaches_one_leaf_of_each_tree(spark, sf0001, rules, inputs):
    """Each rule holds for as many training rows as its leaf counts."""
    found = rules(spark, sf0001).toPandas()
    totals = found.groupby("tree")["train_rows"].sum()
    assert totals.nunique() == 1 and not found.duplicated(["tree", "leaf"]).any()
    if inputs is not None:
        train = inputs(spark, sf0001)
        assert totals.iloc[0] == train.count()
        for row in found.itertuples():
            assert train.where(row.rule).count() == row.train_rows
