"""Principal components fitted on training rows, applied to all rows."""

from __future__ import annotations

from pyspark.ml.feature import PCA, PCAModel
from pyspark.sql import DataFrame, SparkSession


def fit_pca(train: DataFrame, k: int, features: str = "features", out: str = "pca") -> PCAModel:
    """Top-k eigenvectors of the sample covariance; the covariance is aggregated in one pass.

    Projection is dot(x, v) of the uncentred vector; each component's sign is arbitrary.
    """
    return PCA(k=k, inputCol=features, outputCol=out).fit(train)


def explained_variance(spark: SparkSession, model: PCAModel) -> DataFrame:
    """(component, explained_ratio): eigenvalue over the trace, component numbered from 1."""
    rows = [(i + 1, float(v)) for i, v in enumerate(model.explainedVariance.toArray())]
    return spark.createDataFrame(rows, "component int, explained_ratio double")
