"""Decision trees and random forests: fitting, summaries and readable split rules.

Fitting is MLlib's distributed tree learner (binned features, per-level
statistics aggregated across the cluster).  The rules table turns each
root-to-leaf path into text and counts the training rows that reach the leaf,
using the model's own leaf index per row, so counting is one grouped
aggregation over the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.workspace import fresh_folder


def fit_tree(
    train: DataFrame, features: str = "features", label: str = "label", max_depth: int = 6, seed: int = 7
) -> DecisionTreeClassificationModel:
    """A Gini classification tree of depth at most ``max_depth``."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, maxDepth=max_depth, impurity="gini", seed=seed
    ).fit(train)


def fit_forest(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    num_trees: int = 5,
    max_depth: int = 5,
    seed: int = 7,
) -> RandomForestClassificationModel:
    """A forest of Gini trees, each of depth at most ``max_depth``."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        seed=seed,
    ).fit(train)


def fit_regression_forest(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    num_trees: int = 30,
    max_depth: int = 8,
    seed: int = 7,
) -> RandomForestRegressionModel:
    """A forest of regression trees, each of depth at most ``max_depth``."""
    return RandomForestRegressor(
        featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(train)


def tree_summary(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    """Node count, depth, class count and feature count, as one row."""
    return spark.createDataFrame(
        [(model.numNodes, model.depth, model.numClasses, model.numFeatures)],
        "num_nodes int, depth int, num_classes int, num_features int",
    )


def leaf_paths(spark: SparkSession, model, feature_names: Sequence[str]) -> list[tuple[int, int, str, float]]:
    """(tree, leaf, rule, prediction) for every leaf, leaves numbered from left to right.

    Leaf numbers match the model's ``leafCol`` output.  The nodes come from the table
    that the model is saved as; their number depends on the model and not on the data.
    """
    folder = fresh_folder(spark, "tree-nodes")
    model.save(folder)
    saved = spark.read.parquet(f"{folder}/data")
    node = "nodeData.*" if "nodeData" in saved.columns else "*"
    tree = F.col("treeID") if "nodeData" in saved.columns else F.lit(0)
    columns = ["id", "prediction", "leftChild", "rightChild", "split"]
    nodes = {(r["tree"], r["id"]): r for r in saved.select(tree.alias("tree"), node).select("tree", *columns).collect()}
    out: list[tuple[int, int, str, float]] = []
    for tree in sorted({t for t, _ in nodes}):
        leaf, rest = 0, [(0, [])]
        while rest:
            at, path = rest.pop()
            own = nodes[tree, at]
            if own["leftChild"] < 0:
                out.append((tree, leaf, " AND ".join(path) or "TRUE", own["prediction"]))
                leaf += 1
                continue
            name, (threshold,) = feature_names[own["split"]["featureIndex"]], own["split"]["leftCategoriesOrThreshold"]
            rest.append((own["rightChild"], [*path, f"{name} > {threshold}"]))
            rest.append((own["leftChild"], [*path, f"{name} <= {threshold}"]))
    return out


def tree_rules(
    spark: SparkSession,
    model,
    train: DataFrame,
    feature_names: Sequence[str],
    features: str = "features",
    class_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per leaf: tree, leaf, rule, prediction and the training rows reaching it."""
    paths = leaf_paths(spark, model, feature_names)
    schema = T.StructType(
        [
            T.StructField("tree", T.IntegerType()),
            T.StructField("leaf", T.IntegerType()),
            T.StructField("rule", T.StringType()),
            T.StructField("prediction", T.DoubleType()),
        ]
    )
    rules = spark.createDataFrame(paths, schema)
    if class_names is not None:
        names = F.array(*[F.lit(n) for n in class_names])
        rules = rules.withColumn("predicted_class", F.element_at(names, F.col("prediction").cast("int") + 1))
    scored = model.copy().setLeafCol("_leaf").transform(train.select(features))
    leaf = F.col("_leaf")
    if isinstance(model, DecisionTreeClassificationModel):
        reached = scored.select(F.lit(0).alias("tree"), leaf.cast("int").alias("leaf"))
    else:
        reached = scored.select(
            F.posexplode(vector_to_array(leaf)).alias("tree", "leaf")
        ).withColumn("leaf", F.col("leaf").cast("int"))
    counts = reached.groupBy("tree", "leaf").agg(F.count(F.lit(1)).alias("train_rows"))
    return (
        rules.join(counts, ["tree", "leaf"], "left")
        .withColumn("train_rows", F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint"))
    )
