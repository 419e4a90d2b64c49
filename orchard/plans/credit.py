"""Credit-card account exports: ingest, audit, upsert, risk reports, classifiers, segments.

The exports land as one row per text line (``credit_lines``: line_id,
file_name, line_no, line).  Line 1 of every file is a header that may name the
columns in another order, so fields bind by the declared position.  A record
is kept only if it has exactly 25 fields and every non-empty field but SEX
parses as its type; SEX may be ``M``, ``F`` or a numeric code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard import workspace
from orchard.functions.columns import normalize_codes, recode, round_half_even, row_mean_abs
from orchard.functions.vectors import assemble
from orchard.operators.bayes import fit_naive_bayes
from orchard.operators.clustering import fit_kmeans
from orchard.operators.drift import value_drift
from orchard.operators.evaluate import accuracy, confusion_matrix
from orchard.operators.history import extend_history
from orchard.operators.importance import permutation_importance
from orchard.operators.ranking import number_rows
from orchard.operators.scaling import fit_standardizer
from orchard.operators.split import assign_split
from orchard.operators.stats import column_profile, correlation_matrix, outcome_rate
from orchard.operators.trees import fit_forest, fit_tree, tree_rules
from orchard.operators.upsert import CurrentTable, merge_latest
from orchard.sources.lines import classify_lines, quarantine, read_audit
from orchard.store import shared_model, shared_table, table_version
from orchard.tables import table
from orchard.workspace import stored

PAY = [f"pay_{i}" for i in range(1, 7)]
BILL = [f"bill_amt{i}" for i in range(1, 7)]
PAID = [f"pay_amt{i}" for i in range(1, 7)]
# The 24 value columns after the customer id, in export order.
VALUES = ["limit_bal", "sex", "education", "marriage", "age", *PAY, *BILL, *PAID, "defaulted"]
# The 23 model features: every value column but the label.
FEATURES = VALUES[:-1]

# The declared export layout, bound by position.  SEX is text here and
# normalized afterwards, because it mixes letters and numeric codes.
EXPORT_SCHEMA = T.StructType(
    [T.StructField("custid", T.IntegerType()), T.StructField("limit_bal", T.DoubleType()),
     T.StructField("sex", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUES[2:]]
)

# Sex letters to the numeric codes used by the numeric exports.
SEX_CODES = {"M": 1.0, "F": 2.0}
# Decoded names for the risk reports; anything unlisted (NULL too) takes the default.
SEX_NAMES = ({1.0: "Male"}, "Female")
MARRIAGE_NAMES = ({1.0: "Single", 2.0: "Married"}, "Others")
EDUCATION_NAMES = ({1.0: "Graduate", 2.0: "University", 3.0: "High School"}, "Others")

SPLIT_SEED = 42
KMEANS_SEED = 1
MODEL_SEED = 7
SEGMENT_FEATURES = ["sex", "education", "marriage", "age_band"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "credit_lines")


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line with its parsed record and its verdict."""
    return classify_lines(_lines(spark, folder), EXPORT_SCHEMA)


def _parse_accounts(spark: SparkSession, folder: str) -> DataFrame:
    kept = classified_lines(spark, folder).filter(F.col("kind") == "kept")
    rec = F.col("record")
    return kept.select(
        "line_id",
        "file_name",
        "line_no",
        rec["custid"].alias("custid"),
        rec["limit_bal"].alias("limit_bal"),
        normalize_codes(rec["sex"], SEX_CODES).alias("sex"),
        *[rec[c].alias(c) for c in VALUES[2:]],
    )


def _exports(spark: SparkSession, folder: str) -> tuple[str, str]:
    """What results made from the parsed exports depend on: the lines and how they are read."""
    return table_version(spark, folder, "credit_lines"), EXPORT_SCHEMA.json() + repr(SEX_CODES)


def clean_accounts(spark: SparkSession, folder: str, line_no: bool = False) -> DataFrame:
    """The kept records, typed, one row per kept line (repeats stay).

    The first job parses the exports and writes the records; later ones read them.
    """
    records = shared_table(
        spark, "credit-accounts", _exports(spark, folder), lambda: _parse_accounts(spark, folder)
    )
    return records if line_no else records.drop("line_no")


def credit_ingest_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate the exports and write the typed account records; returns the written table."""
    return clean_accounts(spark, folder)


def credit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped records with their file and line number."""
    return quarantine(classified_lines(spark, folder))


def credit_read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, headers, empty lines, kept and dropped records.

    The dropped records themselves are written, with their file and line
    number, to a quarantine table under the shared folder for inspection.
    """
    lines = classified_lines(spark, folder).select("file_name", "line_no", "line", "kind")
    classified = stored(lines, "classified-lines")
    quarantine(classified).write.parquet(workspace.fresh_folder(spark, "credit-quarantine"))
    return read_audit(classified)


ORDER = ["file_name", "line_no"]


def current_accounts(spark: SparkSession, name: object) -> CurrentTable:
    """The stored table ``name`` of each customer's current record, the one with the greatest (file_name, line_no)."""
    return CurrentTable(spark, "current-accounts", name, ["custid"], ORDER)


def credit_account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the kept records into the table of current accounts of these exports and return that table."""
    current = current_accounts(spark, _exports(spark, folder)).merge(clean_accounts(spark, folder, line_no=True))
    return current.select("custid", "line_id", "file_name", *VALUES)


def credit_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's values over the exports, where it appeared, and what changed.

    The history is kept as a table; :func:`orchard.operators.history.extend_history` adds
    the records of a later export to it.
    """

    def build() -> DataFrame:
        return extend_history(None, clean_accounts(spark, folder, line_no=True), "custid", ORDER, VALUES)

    history = shared_table(spark, "account-history", _exports(spark, folder), build)
    first_line, first_file = F.col("first.line_id").alias("first_line_id"), F.col("first.file_name").alias("first_file")
    places = [first_line, first_file, F.col("last.file_name").alias("last_file")]
    return history.select("custid", "version", *places, "records", "is_current", "changed", *VALUES)


def credit_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Last known sex, education, marriage and age of each customer, with ``?`` read as missing.

    A later record that lacks a value never erases a known one, so the values
    may come from different records.
    """
    kept = classify_lines(_lines(spark, folder), EXPORT_SCHEMA, null_value="?").filter(F.col("kind") == "kept")
    record = F.col("record")
    values = {"sex": normalize_codes(record["sex"], SEX_CODES)}
    values |= {c: record[c] for c in ("education", "marriage", "age")}
    rows = kept.select("file_name", "line_no", record["custid"].alias("custid"), *[v.alias(c) for c, v in values.items()])

    def last_known(c: str) -> Column:
        place = F.when(F.col(c).isNotNull(), F.struct(*ORDER, c))
        return F.max(place)[c].alias(c)

    return (
        rows.filter(F.col("custid").isNotNull())
        .groupBy("custid")
        .agg(F.count("*").alias("records"), *[last_known(c) for c in values])
    )


def merge_accounts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of records (with line_no) into a current-accounts table keyed by custid."""
    return merge_latest(current, batch, ["custid"], ORDER)


def _decoded(c: str, names: tuple[dict, str]) -> Column:
    mapping, default = names
    return recode(F.col(c), mapping, default)


def credit_default_rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_accounts(spark, folder)
    return outcome_rate(df, {"sex_name": _decoded("sex", SEX_NAMES)}, "defaulted")


def credit_default_rate_by_marriage_education(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_accounts(spark, folder)
    return outcome_rate(
        df,
        {
            "marriage_name": _decoded("marriage", MARRIAGE_NAMES),
            "education_name": _decoded("education", EDUCATION_NAMES),
        },
        "defaulted",
    )


def credit_default_rate_by_pay_delay(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_accounts(spark, folder)
    bucket = round_half_even(row_mean_abs(PAY))
    return outcome_rate(df, {"avg_pay_dur": bucket}, "defaulted")


def credit_default_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by age rounded to the nearest ten (ties to even); NULL age forms its own group."""
    df = clean_accounts(spark, folder)
    return outcome_rate(df, {"age_band": round_half_even(F.col("age"), -1)}, "defaulted")


def credit_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(clean_accounts(spark, folder), VALUES)


def credit_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(clean_accounts(spark, folder), VALUES)


def credit_export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each export's values have shifted from all other exports, column by column."""
    return value_drift(clean_accounts(spark, folder), "file_name", VALUES)


def _with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return assign_split(df, ["custid"], test_share=0.3, seed=seed)


def credit_split(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train/test side per kept record; every record of a customer shares one side."""
    return _with_split(clean_accounts(spark, folder), seed).select("line_id", "custid", "split")


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _with_split(clean_accounts(spark, folder))
    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull()
    return df.filter(complete).select(
        "line_id",
        "custid",
        "split",
        F.col("defaulted").alias("label"),
        assemble(FEATURES).alias("features"),
        assemble(FEATURES, absolute=True).alias("abs_features"),
    )


def _classifier(spark: SparkSession, folder: str, rows: DataFrame, name: str):
    """One of the three classifiers, fitted on the training side by the first job that needs it."""
    train = rows.filter(F.col("split") == "train")
    kind, fit = {
        "tree": (DecisionTreeClassificationModel, lambda: fit_tree(train, max_depth=6, seed=MODEL_SEED)),
        "forest": (
            RandomForestClassificationModel,
            lambda: fit_forest(train, num_trees=5, max_depth=5, seed=MODEL_SEED),
        ),
        "naive_bayes": (NaiveBayesModel, lambda: fit_naive_bayes(train, features="abs_features")),
    }[name]
    key = _exports(spark, folder), SPLIT_SEED, MODEL_SEED
    return shared_model(spark, f"credit-{name}", key, kind, fit)


def credit_classifier_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Tree, forest and Naive Bayes, fitted on one shared training side, scored on the test side."""
    rows = _model_rows(spark, folder)
    test = rows.filter(F.col("split") == "test")
    scored = [
        _classifier(spark, folder, rows, name)
        .transform(test)
        .select(F.lit(name).alias("model"), "line_id", "custid", "label", "prediction")
        for name in ("tree", "forest", "naive_bayes")
    ]
    return scored[0].unionByName(scored[1]).unionByName(scored[2])


def credit_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy(credit_classifier_predictions(spark, folder), by=["model"])


def credit_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(credit_classifier_predictions(spark, folder), by=["model"])


def equal_bands(df: DataFrame, score: str, key: str, bands: int = 10) -> DataFrame:
    """``df`` with ``band``: rows by falling ``score`` (0 to 1), then rising ``key``, cut into runs of equal size.

    Sizes differ by one at most, larger runs first.
    """
    placed, total = number_rows(df, [F.desc(score), F.asc(key)], "_place")
    small, larger = divmod(total, bands)
    n, in_larger = F.col("_place"), larger * (small + 1)
    band = F.when(n < in_larger, F.floor(n / (small + 1))).otherwise(larger + F.floor((n - in_larger) / max(small, 1)))
    return placed.withColumn("band", (band + 1).cast("int")).drop("_place")


def credit_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's probability of default, by a forest that never saw them, and their risk band.

    Customers are halved by a hash of custid; each half is scored by the forest
    fitted on the other.  An unknown feature is a value of its own, below all others.
    """
    accounts = credit_account_upsert(spark, folder).filter(F.col("custid").isNotNull())
    known = [F.coalesce(c, F.lit(-1e9)).alias(c) for c in FEATURES]
    rows = accounts.select("custid", "defaulted", F.col("defaulted").alias("label"), *known)
    halves = assign_split(rows, ["custid"], test_share=0.5, seed=SPLIT_SEED)
    halves = halves.select("custid", "defaulted", "label", "split", assemble(FEATURES).alias("features"))
    scored = []
    for fitted, other in (("train", "test"), ("test", "train")):
        train = halves.filter((F.col("split") == fitted) & F.col("label").isNotNull())
        forest = fit_forest(train, num_trees=30, max_depth=7, seed=MODEL_SEED)
        scored.append(forest.transform(halves.filter(F.col("split") == other)))
    probability = vector_to_array("probability")[1].alias("probability")
    scores = stored(scored[0].union(scored[1]).select("custid", "defaulted", probability), "risk-scores")
    return equal_bands(scores, "probability", "custid").select("custid", "defaulted", "probability", "band")


def fit_default_score(train: DataFrame, features: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``score``, the probability of default in steps of 0.0001, by a forest.

    Without customers of both kinds to learn from, all scores are equal.
    """
    rows = train.select(F.col("label").cast("double"), assemble(features).alias("features"))
    if rows.select("label").distinct().count() < 2:
        return lambda df: df.withColumn("score", F.lit(0.5))
    forest = fit_forest(rows, num_trees=30, max_depth=7, seed=MODEL_SEED)
    return lambda df: forest.transform(df).withColumn("score", F.round(vector_to_array("probability")[1], 4))


def default_model_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with all features and a known outcome (``label``), and their side of the split."""
    accounts = credit_account_upsert(spark, folder).dropna(subset=["custid", *FEATURES])
    accounts = accounts.where("defaulted IN (0.0, 1.0)").withColumn("label", F.col("defaulted"))
    return _with_split(accounts).select("custid", "split", "label", *FEATURES)


def credit_default_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the credit attributes by how much a forest relies on each to tell who defaults."""
    rows = stored(default_model_customers(spark, folder), "default-drivers")
    score = fit_default_score(rows.where("split = 'train'"), FEATURES)
    return permutation_importance(rows.where("split = 'test'"), FEATURES, score, "custid")


def credit_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Split rules of the credit tree, with the training rows reaching each leaf."""
    rows = _model_rows(spark, folder)
    tree = _classifier(spark, folder, rows, "tree")
    return tree_rules(spark, tree, rows.filter(F.col("split") == "train"), FEATURES)


def _segment_input(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_accounts(spark, folder)
    present = F.lit(True)
    for c in ["sex", "education", "marriage", "age"]:
        present = present & F.col(c).isNotNull()
    return df.filter(present).withColumn("age_band", round_half_even(F.col("age"), -1))


def _scaled(df: DataFrame):
    scaler = fit_standardizer(df, SEGMENT_FEATURES)
    z = {f"z_{c}": scaler.zscore(c, constant_as_zero=True) for c in SEGMENT_FEATURES}
    return df.withColumns(z)


def credit_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Segmentation features centred and scaled by their sample deviation (constant gives 0.0)."""
    scaled = _scaled(_segment_input(spark, folder))
    return scaled.select("line_id", *[F.col(f"z_{c}").alias(c) for c in SEGMENT_FEATURES])


def _segments(spark: SparkSession, folder: str, scale: bool = True) -> DataFrame:
    rows, features = _segment_input(spark, folder), SEGMENT_FEATURES
    if scale:
        rows, features = _scaled(rows), [f"z_{c}" for c in SEGMENT_FEATURES]
    rows = stored(rows, "segment-features")
    return fit_kmeans(rows, features, k=4, seed=KMEANS_SEED).assign(rows)


def credit_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments on standardized sex, education, marriage and age band."""
    return _segments(spark, folder).select("line_id", "custid", "cluster")


def credit_segments_unscaled(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments on the same features in their original units, where age weighs most."""
    return _segments(spark, folder, scale=False).select("line_id", "custid", "cluster")


def credit_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size and centre of each segment in original units, with its default rate."""
    return _segments(spark, folder).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(c) for c in SEGMENT_FEATURES],
        F.avg("defaulted").alias("default_rate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw ``credit_lines`` table) for the tests.
# It restates the keep rule independently: a quote-aware field split, the
# field count, and a plain-number pattern per field.

_NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_INTEGER_RE = r"\s*[+-]?[0-9]+\s*"


def _sql_number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_RE}') THEN TRY_CAST(trim({field}) AS DOUBLE) END"


CLEAN_RECORDS_CTE = (
    """
WITH fields AS (
  SELECT line_id, file_name, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM credit_lines
  WHERE line_no > 1 AND line <> ''
),
kept AS (
  SELECT * FROM fields
  WHERE len(f) = 25
    AND (f[1] = '' OR (regexp_full_match(f[1], '"""
    + _INTEGER_RE
    + """') AND TRY_CAST(trim(f[1]) AS INTEGER) IS NOT NULL))
    AND list_bool_and(list_transform(list_concat([f[2]], f[4:25]),
                      lambda x: x = '' OR regexp_full_match(x, '"""
    + _NUMBER_RE
    + """')))
),
clean AS (
  SELECT line_id, file_name, line_no,
         CAST(NULLIF(trim(f[1]), '') AS INTEGER) AS custid,
         """
    + _sql_number("f[2]")
    + """ AS limit_bal,
         CASE WHEN f[3] = 'M' THEN 1.0 WHEN f[3] = 'F' THEN 2.0 ELSE """
    + _sql_number("f[3]")
    + """ END AS sex,
         """
    + ",\n         ".join(f"{_sql_number(f'f[{i + 4}]')} AS {c}" for i, c in enumerate(VALUES[2:]))
    + """
  FROM kept
)
"""
)

CLEAN_RECORDS_SQL = CLEAN_RECORDS_CTE + "SELECT line_id, file_name, custid, " + ", ".join(VALUES) + " FROM clean"

READ_AUDIT_SQL = """
SELECT l.file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE l.line_no = 1) AS header_lines,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line = '') AS empty_lines,
       count(c.line_id) AS kept_records,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '') - count(c.line_id) AS dropped_records
FROM credit_lines l LEFT JOIN (""" + CLEAN_RECORDS_CTE + """ SELECT line_id FROM clean) c ON l.line_id = c.line_id
GROUP BY l.file_name
"""

CURRENT_ACCOUNTS_SQL = CLEAN_RECORDS_CTE + (
    "SELECT custid, line_id, file_name, " + ", ".join(VALUES) + " FROM clean "
    "QUALIFY row_number() OVER (PARTITION BY custid ORDER BY file_name DESC, line_no DESC) = 1"
)

ACCOUNT_HISTORY_SQL = CLEAN_RECORDS_CTE + (
    ", steps AS (SELECT *, lag(line_id) OVER w IS NULL AS begins, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES)
    + "], lambda x: x IS NOT NULL) AS differing FROM clean WHERE custid IS NOT NULL "
    "WINDOW w AS (PARTITION BY custid ORDER BY file_name, line_no)), "
    "numbered AS (SELECT *, CAST(sum(CASE WHEN begins OR len(differing) > 0 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY custid ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM steps) "
    "SELECT custid, version, arg_min(line_id, (file_name, line_no)) AS first_line_id, min(file_name) AS first_file, "
    "max(file_name) AS last_file, count(*) AS records, version = max(version) OVER (PARTITION BY custid) AS is_current, "
    "CASE WHEN version = 1 THEN [] ELSE arg_min(differing, (file_name, line_no)) END AS changed, "
    + ", ".join(f"any_value({c}) AS {c}" for c in VALUES)
    + " FROM numbered GROUP BY custid, version"
)

_RATE = "count(*) AS total, sum(defaulted) AS defaults, round(100.0 * sum(defaulted) / count(*)) AS per_default"

DEFAULT_RATE_BY_SEX_SQL = CLEAN_RECORDS_CTE + (
    "SELECT CASE WHEN sex = 1.0 THEN 'Male' ELSE 'Female' END AS sex_name, " + _RATE + " FROM clean GROUP BY 1"
)

DEFAULT_RATE_BY_MARRIAGE_EDUCATION_SQL = CLEAN_RECORDS_CTE + (
    "SELECT CASE marriage WHEN 1.0 THEN 'Single' WHEN 2.0 THEN 'Married' ELSE 'Others' END AS marriage_name, "
    "CASE education WHEN 1.0 THEN 'Graduate' WHEN 2.0 THEN 'University' WHEN 3.0 THEN 'High School' "
    "ELSE 'Others' END AS education_name, " + _RATE + " FROM clean GROUP BY 1, 2"
)

DEFAULT_RATE_BY_PAY_DELAY_SQL = CLEAN_RECORDS_CTE + (
    "SELECT round_even((" + " + ".join(f"abs({p})" for p in PAY) + ") / 6.0, 0) AS avg_pay_dur, "
    + _RATE + " FROM clean GROUP BY 1"
)

DEFAULT_RATE_BY_AGE_BAND_SQL = CLEAN_RECORDS_CTE + (
    "SELECT round_even(age, -1) AS age_band, " + _RATE + " FROM clean GROUP BY 1"
)

COLUMN_PROFILE_SQL = CLEAN_RECORDS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM clean"
    for c in VALUES
)

EXPORT_DRIFT_SQL = CLEAN_RECORDS_CTE + (
    ", cells AS ("
    + " UNION ALL ".join(f"SELECT file_name, '{c}' AS \"column\", {c} AS x FROM clean" for c in VALUES)
    + """),
sizes AS (
  SELECT file_name, "column", count(x) FILTER (WHERE NOT isnan(x)) AS n, count(*) AS records FROM cells GROUP BY ALL
),
known AS (SELECT * FROM cells WHERE x IS NOT NULL AND NOT isnan(x)),
points AS (SELECT DISTINCT "column", x FROM known),
own AS (SELECT file_name, "column", x, count(*) AS k FROM known GROUP BY ALL),
steps AS (
  SELECT s.file_name, p."column", p.x, s.n, coalesce(o.k, 0) AS k
  FROM points p JOIN sizes s ON s."column" = p."column"
  LEFT JOIN own o ON o.file_name = s.file_name AND o."column" = p."column" AND o.x = p.x
),
shares AS (
  SELECT file_name, "column", x, n,
         sum(k) OVER (PARTITION BY file_name, "column" ORDER BY x) AS below,
         sum(k) OVER (PARTITION BY "column" ORDER BY x) AS below_all,
         sum(k) OVER (PARTITION BY "column") AS total
  FROM steps
),
drifts AS (
  SELECT file_name, "column", max(abs(below / n - (below_all - below) / (total - n))) AS drift
  FROM shares WHERE n > 0 AND total > n GROUP BY ALL
)
SELECT file_name, "column", n, records - n AS missing, drift
FROM sizes LEFT JOIN drifts USING (file_name, "column")
"""
)

SPLIT_SQL = CLEAN_RECORDS_CTE + (
    "SELECT line_id, custid, CASE WHEN ('0x' || substr(md5('42:' || custid::VARCHAR), 1, 8))::BIGINT "
    "/ 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split FROM clean"
)

_VALUE_LIST = "[" + ", ".join(VALUES) + "]"
_NAME_LIST = "[" + ", ".join(f"'{c}'" for c in VALUES) + "]"

_PAIRS = "[" + ", ".join(
    f"[{i + 1}, {j + 1}]" for i in range(len(VALUES)) for j in range(len(VALUES)) if i != j
) + "]"

FEATURE_CORRELATIONS_SQL = CLEAN_RECORDS_CTE + f"""
, v AS (SELECT {_VALUE_LIST} AS v FROM clean),
long AS (
  SELECT p[1] AS i, p[2] AS j, v[p[1]] AS x, v[p[2]] AS y
  FROM (SELECT v, unnest({_PAIRS}) AS p FROM v)
  WHERE v[p[1]] IS NOT NULL AND v[p[2]] IS NOT NULL
)
SELECT {_NAME_LIST}[i] AS column_a, {_NAME_LIST}[j] AS column_b,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN greatest(-1.0, least(1.0, corr(x, y))) END AS corr
FROM long GROUP BY i, j
"""

SCALED_FEATURES_SQL = CLEAN_RECORDS_CTE + """
, seg AS (
  SELECT line_id, sex, education, marriage, round_even(age, -1) AS age_band FROM clean
  WHERE sex IS NOT NULL AND education IS NOT NULL AND marriage IS NOT NULL AND age IS NOT NULL
),
s AS (SELECT line_id, """ + ", ".join(
    f"{c}, avg({c}) OVER () AS m_{c}, stddev_samp({c}) OVER () AS s_{c}" for c in SEGMENT_FEATURES
) + """ FROM seg)
SELECT line_id, """ + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in SEGMENT_FEATURES
) + " FROM s"
