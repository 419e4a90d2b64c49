"""Results that several jobs need, made once and found again by later jobs and sessions.

A result belongs to a version of its source table and to the settings it was made
with.  It lies under the cluster's shared folder (see :mod:`orchard.workspace`) and
counts once it is complete, so a job that fails leaves nothing that others would use,
and two jobs that make the same result at once do not disturb each other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml.util import JavaMLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.tables import table
from orchard.workspace import shared_root

_DONE = "_SUCCESS"


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """A value that changes whenever a file of the table is added, removed or rewritten."""
    meta = F.col("_metadata")
    file = F.struct(meta["file_path"], meta["file_size"], meta["file_modification_time"])
    files = table(spark, folder, name).select(file.alias("file")).distinct()
    count, one, two = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("file")), F.bit_xor(F.xxhash64(F.lit(1), "file"))
    ).first()
    return f"{count}-{one}-{two}"


def _prefix(spark: SparkSession, purpose: str, key: object) -> str:
    return f"{shared_root(spark)}/orchard-{purpose}-{hashlib.md5(repr(key).encode()).hexdigest()}-"


def _path(spark: SparkSession, name: str):
    """A Hadoop path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def find(spark: SparkSession, purpose: str, key: object) -> str | None:
    """The folder of a complete result, the last by name if there are several."""
    path, files = _path(spark, f"{_prefix(spark, purpose, key)}*/{_DONE}")
    found = sorted(str(status.getPath().getParent()) for status in files.globStatus(path) or [])
    return found[-1] if found else None


def shared_table(spark: SparkSession, purpose: str, key: object, build: Callable[[], DataFrame]) -> DataFrame:
    """The table made earlier for ``key``, or else the one that ``build`` gives, written for others."""
    folder = find(spark, purpose, key)
    if folder is None:
        folder = f"{_prefix(spark, purpose, key)}{uuid.uuid4().hex}"
        build().write.parquet(folder)
    return spark.read.parquet(folder)


def add_version(spark: SparkSession, purpose: str, key: object, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the next version of the table for ``key``, which :func:`find` gives from then on."""
    prefix, last = _prefix(spark, purpose, key), find(spark, purpose, key)
    number = 1 + int(last.rsplit("/", 1)[1].split("-")[-2]) if last else 0
    folder = f"{prefix}{number:012}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def shared_model(
    spark: SparkSession, purpose: str, key: object, kind: type[JavaMLWritable], fit: Callable[[], JavaMLWritable]
) -> JavaMLWritable:
    """The model of class ``kind`` fitted earlier for ``key``, or else the one that ``fit`` gives, saved for others."""
    folder = find(spark, purpose, key)
    if folder is None:
        folder = f"{_prefix(spark, purpose, key)}{uuid.uuid4().hex}"
        fit().save(folder)
        path, files = _path(spark, f"{folder}/{_DONE}")
        files.create(path).close()
    return kind.load(folder)
