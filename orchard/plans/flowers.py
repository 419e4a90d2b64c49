"""Flower measurements: index species, correlate, and classify with a decision tree.

Species are indexed by frequency, most frequent first, equal counts in
alphabetical order.  A Gini tree of depth at most 6 is fitted on the training
side and its predicted indexes are mapped back to species names.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.vectors import assemble
from orchard.operators.evaluate import confusion_matrix
from orchard.operators.split import assign_split
from orchard.operators.stats import target_correlations
from orchard.operators.trees import fit_tree, tree_rules, tree_summary
from orchard.tables import table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPLIT_SEED = 42
TREE_SEED = 7


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    flowers = table(spark, folder, "flower_samples")
    keep = F.col("species").isNotNull()
    for c in MEASURES:
        keep = keep & F.col(c).isNotNull()
    return flowers.filter(keep)


def _indexed(spark: SparkSession, folder: str):
    rows = _complete(spark, folder)
    indexer = StringIndexer(
        inputCol="species", outputCol="label_index", stringOrderType="frequencyDesc"
    ).fit(rows)
    return indexer, indexer.transform(rows)


def flower_label_index(spark: SparkSession, folder: str) -> DataFrame:
    _, indexed = _indexed(spark, folder)
    return indexed.groupBy("species", "label_index").agg(F.count(F.lit(1)).alias("count"))


def flower_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    _, indexed = _indexed(spark, folder)
    return target_correlations(indexed, "label_index", [*MEASURES, "label_index"])


def _fit(spark: SparkSession, folder: str):
    indexer, indexed = _indexed(spark, folder)
    rows = assign_split(indexed, ["sample_id"], test_share=0.3, seed=SPLIT_SEED).withColumn(
        "features", assemble(MEASURES)
    )
    train = rows.filter(F.col("split") == "train")
    model = fit_tree(train, label="label_index", max_depth=6, seed=TREE_SEED)
    return indexer, rows, train, model


def flower_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each held-out sample with its true and its predicted species name."""
    indexer, rows, _, model = _fit(spark, folder)
    test = rows.filter(F.col("split") == "test")
    named = IndexToString(inputCol="prediction", outputCol="predicted_species", labels=indexer.labels)
    return named.transform(model.transform(test)).select("sample_id", "species", "predicted_species")


def flower_tree_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, model = _fit(spark, folder)
    return tree_summary(spark, model)


def flower_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    indexer, _, train, model = _fit(spark, folder)
    return tree_rules(spark, model, train, MEASURES, class_names=indexer.labels)


def flower_tree_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    scored = flower_tree_predictions(spark, folder)
    hit = F.when(F.col("species") == F.col("predicted_species"), 1.0).otherwise(0.0)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def flower_confusion_named(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(flower_tree_predictions(spark, folder), "species", "predicted_species")


# Reference SQL (DuckDB, over the raw ``flower_samples`` table) for the tests.
LABEL_INDEX_SQL = """
SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::DOUBLE AS label_index,
       count(*) AS count
FROM flower_samples
WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL
GROUP BY species
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH idx AS ({LABEL_INDEX_SQL}),
r AS (
  SELECT f.*, idx.label_index FROM flower_samples f JOIN idx USING (species)
  WHERE f.sepal_length IS NOT NULL AND f.sepal_width IS NOT NULL
    AND f.petal_length IS NOT NULL AND f.petal_width IS NOT NULL
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN stddev_samp(label_index) > 0 AND stddev_samp({c}) > 0 "
    f"THEN corr(label_index, {c}) END AS corr FROM r"
    for c in MEASURES
) + "\nUNION ALL\nSELECT 'label_index', CASE WHEN stddev_samp(label_index) > 0 THEN 1.0 END FROM r"
