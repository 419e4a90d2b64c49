"""Marketing-campaign contacts: parse, encode flags, reduce with PCA, classify with a forest.

The contact files land one text line per row, ``;``-separated; line 1 of each
file is a header that names the fields, quoted in some files and bare in
others, so fields bind by the names in their own file's header.  Every field
is read as a string and converted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import flag, parse_number
from orchard.functions.vectors import assemble, vector_to_columns
from orchard.operators.evaluate import accuracy, confusion_matrix
from orchard.operators.pca import explained_variance, fit_pca
from orchard.operators.split import assign_split
from orchard.operators.stats import target_correlations
from orchard.operators.trees import fit_forest, tree_rules
from orchard.sources.lines import parse_header_named
from orchard.tables import table

FIELDS = ["age", "marital", "education", "default", "balance", "loan", "y"]
FEATURES = [
    "age", "single", "married", "divorced", "primary", "secondary", "tertiary",
    "default_flag", "balance_flag", "loan_flag",
]
COMPONENTS = ["pc1", "pc2", "pc3"]
SPLIT_SEED = 42
FOREST_SEED = 7


def campaign_ingest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome (1.0 when y is ``no``), age, and nine exact-match 0/1 flags per contact line."""
    lines = table(spark, folder, "campaign_lines")
    fields = parse_header_named(lines, FIELDS, sep=";", keep=["line_id"])
    return fields.select(
        "line_id",
        flag("y", "no").alias("outcome"),
        parse_number("age").alias("age"),
        flag("marital", "single").alias("single"),
        flag("marital", "married").alias("married"),
        flag("marital", "divorced").alias("divorced"),
        flag("education", "primary").alias("primary"),
        flag("education", "secondary").alias("secondary"),
        flag("education", "tertiary").alias("tertiary"),
        flag("default", "no").alias("default_flag"),
        flag("balance", "no").alias("balance_flag"),
        flag("loan", "no").alias("loan_flag"),
    )


def campaign_target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return target_correlations(campaign_ingest_flags(spark, folder), "outcome", FEATURES, name="feature")


def _pca(spark: SparkSession, folder: str):
    flags = campaign_ingest_flags(spark, folder).filter(F.col("age").isNotNull())
    rows = assign_split(flags, ["line_id"], test_share=0.3, seed=SPLIT_SEED).withColumn(
        "features", assemble(FEATURES)
    )
    model = fit_pca(rows.filter(F.col("split") == "train"), k=3)
    return rows, model


def _projected(spark: SparkSession, folder: str) -> DataFrame:
    rows, model = _pca(spark, folder)
    return model.transform(rows).select(
        "line_id", "split", "outcome", *vector_to_columns("pca", COMPONENTS)
    )


def campaign_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact with an age, projected on three components fitted on the training side."""
    return _projected(spark, folder).select("line_id", "split", *COMPONENTS)


def campaign_pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _pca(spark, folder)
    return explained_variance(spark, model)


def _forest(spark: SparkSession, folder: str):
    projected = _projected(spark, folder).withColumn("features", assemble(COMPONENTS)).withColumnRenamed(
        "outcome", "label"
    ).persist()
    train = projected.filter(F.col("split") == "train")
    return projected, train, fit_forest(train, num_trees=5, max_depth=5, seed=FOREST_SEED)


def campaign_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    projected, _, model = _forest(spark, folder)
    test = projected.filter(F.col("split") == "test")
    return model.transform(test).select("line_id", "label", "prediction")


def campaign_forest_rules(spark: SparkSession, folder: str) -> DataFrame:
    _, train, model = _forest(spark, folder)
    return tree_rules(spark, model, train, COMPONENTS)


def campaign_forest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy(campaign_forest_predictions(spark, folder))


def campaign_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(campaign_forest_predictions(spark, folder))


# Reference SQL (DuckDB, over the raw ``campaign_lines`` table) for the tests:
# a quote-aware ``;`` split, then each field found by its name in the file's header.
_NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _field(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


def _flag(name: str, value: str) -> str:
    return f"CAST(CASE WHEN {_field(name)} = '{value}' THEN 1.0 ELSE 0.0 END AS DOUBLE)"


INGEST_FLAGS_SQL = f"""
WITH parsed AS (
  SELECT line_id, file_name, line_no,
         list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"]*);', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM campaign_lines
  WHERE line <> ''
),
headers AS (SELECT file_name, f AS names FROM parsed WHERE line_no = 1),
body AS (SELECT p.line_id, p.f, h.names FROM parsed p JOIN headers h USING (file_name) WHERE p.line_no > 1)
SELECT line_id,
       {_flag('y', 'no')} AS outcome,
       CASE WHEN regexp_full_match({_field('age')}, '{_NUMBER_RE}') THEN TRY_CAST(trim({_field('age')}) AS DOUBLE) END AS age,
       {_flag('marital', 'single')} AS single,
       {_flag('marital', 'married')} AS married,
       {_flag('marital', 'divorced')} AS divorced,
       {_flag('education', 'primary')} AS "primary",
       {_flag('education', 'secondary')} AS secondary,
       {_flag('education', 'tertiary')} AS tertiary,
       {_flag('default', 'no')} AS default_flag,
       {_flag('balance', 'no')} AS balance_flag,
       {_flag('loan', 'no')} AS loan_flag
FROM body
"""

TARGET_CORRELATIONS_SQL = f"WITH flags AS ({INGEST_FLAGS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_samp(outcome) > 0 AND stddev_samp(\"{c}\") > 0 "
    f"THEN corr(outcome, \"{c}\") END AS corr FROM flags WHERE outcome IS NOT NULL AND \"{c}\" IS NOT NULL"
    for c in FEATURES
)
