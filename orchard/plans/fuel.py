"""Fuel-economy records: clean, correlate, split and fit a least-squares line for mpg.

A missing horsepower is replaced by the fixed value 80.0 (not the mean); NaN
is left as it is and keeps the row out of the regression.  The features are
displacement, horsepower, acceleration and model year.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import numeric_columns
from orchard.functions.vectors import assemble
from orchard.operators.evaluate import r2_score
from orchard.operators.linear import coefficient_table, fit_linear
from orchard.operators.split import assign_split
from orchard.operators.stats import target_correlations
from orchard.sources.files import read_csv, write_csv
from orchard.tables import table
from orchard.workspace import fresh_folder

NUMERIC = ["mpg", "cylinders", "displacement", "hp", "weight", "acceleration", "model_year"]
FEATURES = ["displacement", "hp", "acceleration", "model_year"]
HP_FILL = 80.0
SPLIT_SEED = 42


def clean_fuel(spark: SparkSession, folder: str) -> DataFrame:
    records = table(spark, folder, "fuel_records")
    return records.withColumn("hp", F.coalesce(F.col("hp"), F.lit(HP_FILL)))


def fuel_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records, persisted so the steps that follow reuse one computation."""
    return clean_fuel(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)


EXPORT_SCHEMA = T.StructType([*(T.StructField(c, T.DoubleType()) for c in NUMERIC), T.StructField("name", T.StringType())])


def fuel_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Export the records as CSV with ``?`` for NULL, read them back by a declared schema, and profile the numbers.

    NaN and infinite values are counted apart and left out of the statistics.
    """
    out = fresh_folder(spark, "fuel-export")
    write_csv(table(spark, folder, "fuel_records").select(*EXPORT_SCHEMA.names), out, header=True, null_value="?")
    records = read_csv(spark, out, schema=EXPORT_SCHEMA, header=True, null_value="?", multiline=True, line_sep="\n")
    columns = numeric_columns(records)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in columns])).alias("v")
    x = F.col("x")
    finite = F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)
    return (
        records.select(values)
        .select("v.column", "v.x", finite.alias("finite"))
        .groupBy("column")
        .agg(
            F.count("finite").alias("n"),
            F.count(F.when(x.isNull(), 1)).alias("nulls"),
            (F.count("x") - F.count("finite")).alias("non_finite"),
            F.avg("finite").alias("mean"),
            F.stddev_samp("finite").alias("stddev"),
            F.min("finite").alias("min"),
            F.max("finite").alias("max"),
        )
    )


def fuel_target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return target_correlations(clean_fuel(spark, folder), "mpg", NUMERIC)


def _split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return assign_split(df, ["record_id"], test_share=0.2, seed=seed)


def fuel_split(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train/test side per record, from a hash of record_id and the seed."""
    return _split(clean_fuel(spark, folder), seed).select("record_id", "split")


def fuel_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the cleaned table and of each side, from one pass."""
    split = _split(clean_fuel(spark, folder))
    wide = split.agg(
        F.count(F.lit(1)).alias("all"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    )
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("set"), F.col(s).alias("rows")) for s in ("all", "train", "test")]))
    return wide.select(rows.alias("r")).select("r.*")


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _split(clean_fuel(spark, folder))
    usable = F.lit(True)
    for c in FEATURES:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    return df.filter(usable).withColumn("features", assemble(FEATURES))


def _fit(spark: SparkSession, folder: str):
    rows = _model_rows(spark, folder)
    train = rows.filter(F.col("split") == "train")
    return rows, train, fit_linear(train, label="mpg")


def fuel_linreg_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    _, _, model = _fit(spark, folder)
    return coefficient_table(spark, model, FEATURES)


def fuel_linreg_train_r2(spark: SparkSession, folder: str) -> DataFrame:
    _, train, model = _fit(spark, folder)
    return r2_score(model.transform(train), "mpg", "prediction")


def fuel_linreg_predictions(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, model = _fit(spark, folder)
    test = rows.filter(F.col("split") == "test")
    return model.transform(test).select("record_id", "mpg", "prediction")


def fuel_linreg_test_r2(spark: SparkSession, folder: str) -> DataFrame:
    return r2_score(fuel_linreg_predictions(spark, folder), "mpg", "prediction")


# Reference SQL (DuckDB, over the raw ``fuel_records`` table) for the tests.
CLEAN_SQL = "SELECT * REPLACE (coalesce(hp, 80.0) AS hp) FROM fuel_records"

TARGET_CORRELATIONS_SQL = f"WITH c AS ({CLEAN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS \"column\", CASE WHEN stddev_samp(mpg) > 0 AND stddev_samp({x}) > 0 "
    f"THEN corr(mpg, {x}) END AS corr FROM c WHERE NOT isnan(mpg) AND NOT isnan({x})"
    for x in NUMERIC
)

SPLIT_SQL = (
    "SELECT record_id, CASE WHEN ('0x' || substr(md5('42:' || record_id::VARCHAR), 1, 8))::BIGINT "
    "/ 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM fuel_records"
)

SPLIT_COUNTS_SQL = f"""
WITH s AS ({SPLIT_SQL})
SELECT 'all' AS set, count(*) AS rows FROM s
UNION ALL SELECT 'train', count(*) FROM s WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM s WHERE split = 'test'
"""
