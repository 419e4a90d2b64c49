"""Loading the raw tables a job reads, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as it is, so filters and column pruning reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
