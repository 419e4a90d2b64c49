"""Ordinary least squares with MLlib, reported as a coefficient table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession


def fit_linear(
    train: DataFrame, features: str = "features", label: str = "label", max_iter: int = 25
) -> LinearRegressionModel:
    """Unregularized least squares with an intercept.

    The normal-equation solver aggregates the small Gram matrix across the
    cluster in one pass and solves it exactly on the driver.
    """
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    ).fit(train)


def coefficient_table(
    spark: SparkSession, model: LinearRegressionModel, names: Sequence[str]
) -> DataFrame:
    """(term, estimate) rows: the intercept, then one per feature in order."""
    rows = [("intercept", float(model.intercept))] + [
        (n, float(v)) for n, v in zip(names, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, estimate double")
