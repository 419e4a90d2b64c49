"""Car specifications: encode text fields, standardize, cluster, restore units.

``car_specs`` holds every value as text.  Doors and body become 0/1 flags,
horsepower, rpm and city mpg become numbers (``?`` and other text give NULL),
each feature is standardized with its mean and sample deviation, and k-means
groups the cars into four clusters whose centres are reported in original units.
Unknown prices are estimated from all other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import flag, parse_number, recode
from orchard.functions.vectors import assemble
from orchard.operators.clustering import fit_kmeans
from orchard.operators.scaling import fit_standardizer
from orchard.operators.split import assign_split
from orchard.operators.stats import column_profile
from orchard.operators.trees import fit_regression_forest
from orchard.tables import table
from orchard.workspace import stored

FEATURES = ["doors", "body", "hp", "rpm", "mpg"]
KMEANS_SEED = 1
SPLIT_SEED = 42
FOREST_SEED = 7

# What a price is estimated from: numbers as text, and the words that other columns may hold.
PRICE_NUMBERS = ["hp", "rpm", "mpg_city", "mpg_hwy"]
PRICE_WORDS = {
    "fuel_type": ["gas", "diesel"],
    "aspiration": ["std", "turbo"],
    "doors": ["two", "four"],
    "body": ["sedan", "hatchback", "wagon", "hardtop", "convertible"],
    "drive": ["fwd", "rwd", "4wd"],
}
CYLINDERS = {
    "two": 2.0, "three": 3.0, "four": 4.0, "five": 5.0, "six": 6.0, "seven": 7.0,
    "eight": 8.0, "nine": 9.0, "ten": 10.0, "eleven": 11.0, "twelve": 12.0,
}


def car_encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """doors: 0.0 for ``two`` else 1.0; body: 0.0 for ``sedan`` else 1.0; numbers parsed."""
    cars = table(spark, folder, "car_specs")
    return cars.select(
        "car_id",
        flag("doors", "two", invert=True).alias("doors"),
        flag("body", "sedan", invert=True).alias("body"),
        parse_number("hp").alias("hp"),
        parse_number("rpm").alias("rpm"),
        parse_number("mpg_city").alias("mpg"),
    )


def car_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(car_encoded_features(spark, folder), FEATURES, name="feature")


def car_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """(x − mean) / sample deviation per feature; NULL for a NULL value or a constant feature."""
    encoded = car_encoded_features(spark, folder)
    scaler = fit_standardizer(encoded, FEATURES)
    return encoded.select("car_id", *[scaler.zscore(c).alias(c) for c in FEATURES])


def _clustered(spark: SparkSession, folder: str) -> DataFrame:
    encoded = car_encoded_features(spark, folder)
    scaler = fit_standardizer(encoded, FEATURES)
    constant = [c for c, (_, sd) in scaler.stats.items() if not sd]
    zscores = encoded.select("car_id", *[scaler.zscore(c, constant_as_zero=c in constant).alias(c) for c in FEATURES])
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    usable = zscores.filter(complete).persist()
    clusters = fit_kmeans(usable, FEATURES, k=4, seed=KMEANS_SEED)
    return clusters.assign(usable).select(
        "car_id", "cluster", *[scaler.restore(c).alias(c) for c in FEATURES]
    )


def car_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each clustered car with its cluster and its features restored to original units."""
    return _clustered(spark, folder)


def car_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder).groupBy("cluster").agg(F.count(F.lit(1)).alias("count"))


def car_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: cars, and the mean of each restored feature over its members."""
    return _clustered(spark, folder).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cars"), *[F.avg(c).alias(c) for c in FEATURES]
    )


def car_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The encoded cars with the smallest ids; a per-partition top-k, merged once."""
    return car_encoded_features(spark, folder).orderBy("car_id").limit(rows)


def _price_features() -> list[Column]:
    """Features of a car beside its price; what is unknown or odd has a value of its own."""
    word = {c: F.lower(F.trim(c)) for c in [*PRICE_WORDS, "cylinders"]}
    return [
        *[F.coalesce(parse_number(c), F.lit(-1.0)).alias(f"f_{c}") for c in PRICE_NUMBERS],
        *[F.coalesce(flag(word[c], v), F.lit(0.0)).alias(f"f_{c}_{v}") for c, words in PRICE_WORDS.items() for v in words],
        recode(word["cylinders"], CYLINDERS, -1.0).alias("f_cylinders"),
    ]


def car_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's known price, and the price that a model estimates which never saw it.

    Cars are halved by a hash of car_id, and each half is estimated by a forest that
    learned the logarithm of the other half's prices.  If the other half has no known price, the
    estimate is that of the first other car by car_id that has one.  A price is known if it is a finite
    number above 0.
    """
    price = parse_number("price")
    price = F.when((price > 0) & (price < float("inf")), price)
    features = _price_features()
    cars = table(spark, folder, "car_specs").select("car_id", price.alias("price"), *features)
    cars = assign_split(cars, ["car_id"], test_share=0.5, seed=SPLIT_SEED)
    names = [c for c in cars.columns if c.startswith("f_")]
    vector = assemble(names).alias("features")
    cars = stored(cars.select("car_id", "price", "split", F.log("price").alias("label"), vector), "car-prices")
    known = cars.where("price IS NOT NULL")
    halves = []
    for fitted, other in (("train", "test"), ("test", "train")):
        train, rest = known.where(F.col("split") == fitted), cars.where(F.col("split") == other)
        if train.isEmpty():
            # No car needs more than the first two: one of them is another car.
            estimate = F.lit(None).cast("double")
            for row in reversed(known.groupBy("car_id").agg(F.min("price").alias("price")).orderBy("car_id").head(2)):
                estimate = F.when(~F.col("car_id").eqNullSafe(row["car_id"]), row["price"]).otherwise(estimate)
        else:
            rest = fit_regression_forest(train, num_trees=30, max_depth=8, seed=FOREST_SEED).transform(rest)
            estimate = F.exp("prediction")
        halves.append(rest.select("car_id", "price", estimate.alias("estimate")))
    return halves[0].union(halves[1])


# Reference SQL (DuckDB, over the raw ``car_specs`` table) for the tests.
_NUMBER_RE = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _sql_number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_RE}') THEN TRY_CAST(trim({field}) AS DOUBLE) END"


ENCODED_FEATURES_SQL = f"""
SELECT car_id,
       CAST(CASE WHEN doors = 'two' THEN 0.0 ELSE 1.0 END AS DOUBLE) AS doors,
       CAST(CASE WHEN body = 'sedan' THEN 0.0 ELSE 1.0 END AS DOUBLE) AS body,
       {_sql_number('hp')} AS hp,
       {_sql_number('rpm')} AS rpm,
       {_sql_number('mpg_city')} AS mpg
FROM car_specs
"""

FEATURE_STATS_SQL = f"WITH e AS ({ENCODED_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM e"
    for c in FEATURES
)

ZSCORES_SQL = (
    f"WITH e AS ({ENCODED_FEATURES_SQL}), s AS (SELECT car_id, "
    + ", ".join(f"{c}, avg({c}) OVER () AS m_{c}, stddev_samp({c}) OVER () AS s_{c}" for c in FEATURES)
    + " FROM e)\nSELECT car_id, "
    + ", ".join(f"({c} - m_{c}) / NULLIF(s_{c}, 0) AS {c}" for c in FEATURES)
    + " FROM s"
)

PREVIEW_SQL = f"SELECT * FROM ({ENCODED_FEATURES_SQL}) ORDER BY car_id LIMIT 20"
