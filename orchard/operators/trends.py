"""Terms whose share of all texts rose most from one period to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 86400
_MONDAY = 4 * 86400  # 1970-01-05, in seconds


def week_start(time: str) -> Column:
    """The Monday, 00:00 UTC, on or before a timestamp, in whatever time zone the session is."""
    weeks = F.floor((F.unix_seconds(time) - _MONDAY) / WEEK)
    return F.timestamp_seconds(weeks * WEEK + _MONDAY)


def rising_terms(texts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` terms of each week by the rise of their share against the week before.

    ``texts`` has one row for each text, with week_start and tokens.  A term counts once
    for each text, and the empty token is no term.  Rises are compared as whole numbers
    over the week's common denominator, so that equal ones tie exactly; ties go by term.
    Returns week_start, rank, term, posts (texts with the term), share and rise.
    """
    texts = texts.where("week_start IS NOT NULL")
    totals = texts.groupBy("week_start").agg(F.count("*").alias("total"))
    terms = (
        texts.select("week_start", F.explode_outer(F.array_distinct("tokens")).alias("term"))
        .where("term <> ''")
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("posts"))
    )
    # Every count serves its own week and the next one, so one grouping replaces a join of all terms.
    next_week = F.timestamp_seconds(F.unix_seconds("week_start") + WEEK)

    def both_weeks(df: DataFrame, value: str, *keys: str) -> DataFrame:
        now = df.select("week_start", *keys, F.col(value), F.lit(0).cast("long").alias("before"))
        then = df.select(next_week.alias("week_start"), *keys, F.lit(0).cast("long").alias(value), F.col(value))
        sums = F.sum(value).alias(value), F.sum("before").alias("before")
        return now.union(then).groupBy("week_start", *keys).agg(*sums).where(F.col(value) > 0)

    weeks = both_weeks(totals, "total").withColumnRenamed("before", "total_before")
    whole = "CAST({} AS decimal(19, 0)) * {}"
    rise = F.expr(
        f"{whole.format('posts', 'greatest(total_before, 1)')} - {whole.format('before', 'total')}"
    )
    ranked = Window.partitionBy("week_start").orderBy(F.desc("units"), "term")
    return (
        both_weeks(terms, "posts", "term")
        .join(weeks, "week_start")
        .withColumn("units", rise)
        .where("units > 0")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
        .select(
            "week_start",
            "rank",
            "term",
            "posts",
            (F.col("posts") / F.col("total")).alias("share"),
            (F.col("posts") / F.col("total") - F.col("before") / F.greatest("total_before", F.lit(1))).alias("rise"),
        )
    )
