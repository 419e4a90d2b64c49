"""Scratch folders for files a job writes itself (models, staged CSV, stream state).

Folders live under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, so every executor sees them and they survive
the loss of any one machine.  Only when that setting is missing and Spark runs
in local mode does a job fall back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="orchard-")
        sc.setCheckpointDir(local)
        return local
    raise ValueError(
        "spark.checkpoint.dir is not set: name a folder that every executor can reach"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for this run under the shared root."""
    return f"{shared_root(spark)}/orchard-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read again, so that nothing before it runs twice."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
