"""Film posts: a sentiment classifier, two streaming counts and the terms on the rise.

Posts arrive out of posting order and some are re-delivered.  The streaming
jobs read the posts table as a file stream; the classifier learns from the
labelled posts only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import flag
from orchard.operators.bayes import fit_text_classifier
from orchard.operators.split import assign_split
from orchard.operators.text import tokenize
from orchard.operators.trends import rising_terms, week_start
from orchard.streaming.posts import arrival_batch_counts, hourly_unique_posts, replay, run_first_arrivals
from orchard.tables import table
from orchard.workspace import fresh_folder, stored

SPLIT_SEED = 42


def labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled post_id, the first delivery kept."""
    posts = table(spark, folder, "posts").filter(F.col("sentiment").isNotNull())
    first = F.min_by(F.struct("text", "sentiment", "posted_at"), F.struct("arrived_at", "text", "sentiment"))
    return posts.groupBy("post_id").agg(first.alias("p")).select("post_id", "p.*")


def _fit_sentiment(spark: SparkSession, folder: str) -> tuple[DataFrame, PipelineModel]:
    """The labelled posts with their side of the split, and a classifier fitted on the training side."""
    rows = assign_split(labelled_posts(spark, folder), ["post_id"], test_share=0.3, seed=SPLIT_SEED)
    rows = stored(rows.withColumn("label", flag("sentiment", "positive")), "labelled-posts")
    return rows, fit_text_classifier(rows.filter(F.col("split") == "train"), text="text")


def post_sentiment_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on TF-IDF of the training posts; label 1.0 for ``positive``."""
    rows, model = _fit_sentiment(spark, folder)
    return model.transform(rows.filter(F.col("split") == "test")).select("post_id", "label", "prediction")


def post_stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts and score each that the classifier did not learn from, on its first arrival."""
    _, model = _fit_sentiment(spark, folder)

    def score(posts: DataFrame) -> DataFrame:
        sides = assign_split(posts, ["post_id"], test_share=0.3, seed=SPLIT_SEED)
        name = F.when(F.col("prediction") == 1.0, "positive").otherwise("negative")
        # Posts learned from stay in the sink without a prediction, so that later deliveries are known.
        new = F.col("sentiment").isNull() | (F.col("split") == "test")
        return model.transform(sides).select("post_id", "posted_at", "sentiment", F.when(new, name).alias("prediction"))

    def run(posts: DataFrame, sink: str, checkpoint: str) -> None:
        run_first_arrivals(posts, score, sink, checkpoint)

    scored = replay(table(spark, folder, "posts"), lambda posts: posts, fresh_folder(spark, "post-sentiment"), run=run)
    return scored.where("prediction IS NOT NULL")


def post_arrival_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts in arrival order; per ten-second arrival batch, its rows and the last three batches' rows."""
    return replay(table(spark, folder, "posts"), arrival_batch_counts, fresh_folder(spark, "post-arrivals"))


def post_hourly_unique_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts in arrival order; distinct posts per posting hour with a one-hour watermark."""
    return replay(table(spark, folder, "posts"), hourly_unique_posts, fresh_folder(spark, "post-hours"))


def post_trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts; per week of posting, the ten terms whose share of posts rose most against the week before.

    The stream keeps the tokens of each post on its first arrival, so a post counts in
    its own week however late it arrives, and re-deliveries change nothing.
    """

    def split(posts: DataFrame) -> DataFrame:
        return tokenize(posts).select("post_id", week_start("posted_at").alias("week_start"), "tokens")

    def run(posts: DataFrame, sink: str, checkpoint: str) -> None:
        run_first_arrivals(posts, split, sink, checkpoint)

    posts = replay(table(spark, folder, "posts"), lambda posts: posts, fresh_folder(spark, "post-terms"), run=run)
    # The marker that ends the input has no post_id and is never in the sink.
    return rising_terms(posts)
