"""Streaming counts over posts: arrival batches and distinct posts per posting hour.

Posts land as Parquet files in a folder and are read with Spark's file stream
source.  Both jobs are event-time aggregations in append mode, so each result
row is written once, when its window can no longer change; progress and
aggregation state live in a checkpoint folder, so a stopped job resumes where
it left off without losing or double-counting rows, and the Parquet file sink
commits each micro-batch exactly once.

A bounded replay (a backfill of a finished day, or a test) ends with an
end-of-input marker: one row, timestamped far in the future, dropped into a
control folder that the job also streams.  It moves the watermark past every
open window so the last windows are written too; the marker itself is never
counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

# Event time of the end-of-input marker: later than any real post.
END_OF_INPUT = dt.datetime(9999, 1, 1)


def post_stream(
    spark: SparkSession,
    landing: str,
    control: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Posts landing in ``landing``, plus end-of-input markers from ``control``."""
    # An empty dataset creates the control folder the marker stream watches.
    spark.createDataFrame([], POST_SCHEMA).write.mode("append").parquet(control)
    reader = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    data = reader.parquet(landing)
    markers = spark.readStream.schema(POST_SCHEMA).parquet(control)
    return data.unionByName(markers)


def end_input(spark: SparkSession, control: str) -> None:
    """Drop the end-of-input marker into the control folder."""
    marker = spark.createDataFrame(
        [(None, END_OF_INPUT, END_OF_INPUT, None, None)], POST_SCHEMA
    )
    marker.coalesce(1).write.mode("append").parquet(control)


def arrival_batch_counts(posts: DataFrame, batch_seconds: int = 10, span: int = 3) -> DataFrame:
    """Per arrival batch [b, b + 10 s): its rows and the rows of it and the two before it.

    A sliding window of three batches, advancing one batch at a time, ends
    with each batch: its whole count is the three-batch total and the count
    of its last ten seconds is the batch's own size.  The stream is in
    arrival order, so the watermark on arrival time needs no delay.
    """
    width = batch_seconds * span
    timed = posts.withWatermark("arrived_at", "0 seconds").filter(
        F.col("arrived_at") < F.lit(END_OF_INPUT)
    )
    step = F.expr(f"INTERVAL {batch_seconds} SECONDS")
    windowed = timed.select(
        "arrived_at", F.window("arrived_at", f"{width} seconds", f"{batch_seconds} seconds").alias("w")
    )
    grouped = windowed.groupBy("w").agg(
        F.count(F.lit(1)).alias("last3_rows"),
        F.count(F.when(F.col("arrived_at") >= F.col("w.end") - step, 1)).alias("rows"),
    )
    return grouped.filter(F.col("rows") > 0).select(
        (F.col("w.end") - step).alias("batch_start"), "rows", "last3_rows"
    )


def hourly_unique_posts(posts: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Distinct posts per hour of posting time; re-deliveries count once, late rows are dropped.

    The watermark trails the latest posting time seen by ``lateness``; rows
    behind it are discarded, and a window is written once the watermark
    passes its end.
    """
    timed = posts.withWatermark("posted_at", lateness).filter(F.col("posted_at") < F.lit(END_OF_INPUT))
    # Repeats are removed within the window: its end and not the posting time
    # decides whether a row is late, so a post counts as long as its hour is open.
    hours = timed.select("post_id", F.window("posted_at", "1 hour").alias("w")).dropDuplicates(["post_id", "w"])
    counts = hours.groupBy("w").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(F.col("w.start").alias("window_start"), "posts")


def first_arrivals(posts: DataFrame) -> DataFrame:
    """The delivery of each post that arrived first; of those at the same time, the least by its other values."""
    values = [c for c in posts.columns if c != "post_id"]
    first = F.min_by(F.struct(*values), F.struct("arrived_at", *values))
    return posts.where("post_id IS NOT NULL").groupBy("post_id").agg(first.alias("_first")).select("post_id", "_first.*")


def run_first_arrivals(posts: DataFrame, change: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    """Process everything that has landed: ``change`` posts on their first arrival, and append them to the sink.

    ``change`` returns one row with its post_id for each post.  Each micro-batch is cut
    down to the first delivery of each post, and posts that the sink holds already
    are left out.  A micro-batch that is repeated after a failure thus adds what is missing
    and nothing twice.
    """

    def append(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        changed = change(first_arrivals(batch).limit(0))
        changed.write.mode("append").parquet(sink)
        known = spark.read.schema(changed.schema).parquet(sink).select("post_id")
        change(first_arrivals(batch).join(known, "post_id", "left_anti")).write.mode("append").parquet(sink)

    writer = posts.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_available(result: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Process everything that has landed, append closed rows to the sink, then stop."""
    writer = (
        result.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start(sink).awaitTermination()


def replay(
    posts: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    work: str,
    span_days: int = 120,
    run: Callable[[DataFrame, str, str], None] = run_available,
) -> DataFrame:
    """Run a job over a table of past posts as if they arrived now, and read the sink table.

    The posts are dealt once into folders by their time of arrival and land in that
    order, ``span_days`` at a time.  ``run`` processes what has landed and stops; the next
    run goes on from its checkpoint.
    """
    spark = posts.sparkSession
    landing, control, sink, checkpoint = (f"{work}/{name}" for name in ("landing", "control", "sink", "checkpoint"))
    posts = posts.select(*POST_SCHEMA.names)
    posts.limit(0).write.parquet(landing)
    result = build(post_stream(spark, landing, control))
    span = F.floor(F.unix_seconds("arrived_at") / (span_days * 86400))
    posts.where("arrived_at IS NOT NULL").withColumn("span", span).write.partitionBy("span").parquet(f"{work}/spans")
    spans = spark.read.schema(T.StructType([*POST_SCHEMA, T.StructField("span", T.LongType())])).parquet(f"{work}/spans")
    for (number,) in spans.select("span").distinct().orderBy("span").collect():
        spans.where(F.col("span") == number).drop("span").write.mode("append").parquet(landing)
        run(result, sink, checkpoint)
    end_input(spark, control)
    run(result, sink, checkpoint)
    return spark.read.parquet(sink)
