"""Streaming counts: compared with a direct computation, and resumed after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from orchard.plans import posts
from orchard.streaming.posts import (
    POST_SCHEMA,
    arrival_batch_counts,
    end_input,
    hourly_unique_posts,
    post_stream,
    run_available,
    run_first_arrivals,
)


def _as_epoch(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def test_arrival_batches_match_direct_count(spark, sf001):
    got = posts.post_arrival_batch_counts(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/posts.parquet").select(
        F.unix_seconds("arrived_at").alias("s")
    ).toPandas()
    counts = ((raw.s // 10) * 10).value_counts().to_dict()
    want = {b: (n, n + counts.get(b - 10, 0) + counts.get(b - 20, 0)) for b, n in counts.items()}
    have = {_as_epoch(r.batch_start): (r.rows, r.last3_rows) for r in got}
    assert len(got) == len(have)
    assert have == want


def test_hourly_unique_within_bounds(spark, sf001):
    got = {_as_epoch(r.window_start): r.posts for r in posts.post_hourly_unique_counts(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/posts.parquet").select(
        "post_id", F.unix_seconds("posted_at").alias("p"), F.unix_seconds("arrived_at").alias("a")
    ).toPandas()
    raw["w"] = (raw.p // 3600) * 3600
    upper = raw.groupby("w").post_id.nunique().to_dict()
    timely = raw[raw.a <= raw.w + 3600 + 59 * 60].groupby("w").post_id.nunique().to_dict()
    for w, n in timely.items():
        assert w in got and n <= got[w] <= upper[w]


def _made_up_posts(spark):
    # Made-up posts for the test: a burst of arrivals, a re-delivery, and a
    # post that lands nearly four hours after it was written.
    base = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = []
    pid = 0
    for minute in range(0, 240, 7):
        for k in range(3):
            posted = base + dt.timedelta(minutes=minute, seconds=k * 4)
            rows.append((pid, posted, posted + dt.timedelta(seconds=k), f"text {pid}", None))
            pid += 1
    rows.append((1, rows[1][1], rows[1][2] + dt.timedelta(minutes=3), rows[1][3], None))
    rows.append((999, base + dt.timedelta(minutes=5), base + dt.timedelta(hours=3, minutes=55), "late", None))
    return spark.createDataFrame(sorted(rows, key=lambda r: r[2]), POST_SCHEMA)


def _chunks(frame, chunks: int):
    ordered = frame.orderBy("arrived_at").collect()
    size = -(-len(ordered) // chunks)
    return [ordered[i : i + size] for i in range(0, len(ordered), size)]


def test_resume_gives_the_same_result(spark):
    data = _made_up_posts(spark)
    parts = _chunks(data, 6)
    for build in (arrival_batch_counts, hourly_unique_posts):
        one_shot_dir = tempfile.mkdtemp(prefix="run-")
        spark.createDataFrame(data.collect(), POST_SCHEMA).coalesce(1).write.parquet(f"{one_shot_dir}/landing")
        stream = post_stream(spark, f"{one_shot_dir}/landing", f"{one_shot_dir}/control")
        run_available(build(stream), f"{one_shot_dir}/sink", f"{one_shot_dir}/cp")
        end_input(spark, f"{one_shot_dir}/control")
        run_available(build(stream), f"{one_shot_dir}/sink", f"{one_shot_dir}/cp")
        expected = sorted(tuple(r) for r in spark.read.parquet(f"{one_shot_dir}/sink").collect())

        work = tempfile.mkdtemp(prefix="run-")
        landing = f"{work}/landing"
        stream = None
        for i, part in enumerate(parts):
            spark.createDataFrame(part, POST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            if stream is None:
                stream = post_stream(spark, landing, f"{work}/control", max_files_per_batch=1)
            if i in (2, len(parts) - 1):
                # Stop and restart from the checkpoint after a few files.
                run_available(build(stream), f"{work}/sink", f"{work}/cp")
        end_input(spark, f"{work}/control")
        run_available(build(stream), f"{work}/sink", f"{work}/cp")
        resumed = sorted(tuple(r) for r in spark.read.parquet(f"{work}/sink").collect())
        if build is arrival_batch_counts:
            assert resumed == expected
        else:
            got = {r[0]: r[1] for r in resumed}
            # 27 posts were written in the first hour.  The re-delivered one
            # counts once; the one landing nearly four hours late arrives after the
            # watermark has passed its hour and is dropped.
            assert got[dt.datetime(2025, 3, 1, 12, 0)] == 27
            assert len(got) == 4
            assert sorted(got) == sorted(r[0] for r in expected)


def test_a_late_post_counts_while_its_hour_is_open(spark):
    # Made-up posts, one file each: the last was written at 13:01, less than an
    # hour before the end of 13:00 to 14:00 fell behind the watermark.
    day = dt.datetime(2025, 3, 1)
    times = [(13.5, 13.5), (14.6, 14.6), (14.7, 14.7), (14.75, 14.75), (13.02, 14.8)]
    work = tempfile.mkdtemp(prefix="run-")
    stream = None
    for number, (posted, arrived) in enumerate(times):
        row = (number, day + dt.timedelta(hours=posted), day + dt.timedelta(hours=arrived), "text", None)
        spark.createDataFrame([row], POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = stream or post_stream(spark, f"{work}/landing", f"{work}/control", max_files_per_batch=1)
        run_available(hourly_unique_posts(stream), f"{work}/sink", f"{work}/cp")
    end_input(spark, f"{work}/control")
    run_available(hourly_unique_posts(stream), f"{work}/sink", f"{work}/cp")
    counts = {r[0].hour: r[1] for r in spark.read.parquet(f"{work}/sink").collect()}
    assert counts == {13: 2, 14: 3}


def test_replay_of_a_table_in_many_files(spark):
    data = _made_up_posts(spark)
    work = tempfile.mkdtemp(prefix="run-")
    data.repartition(5).write.parquet(f"{work}/posts.parquet")
    got = posts.post_arrival_batch_counts(spark, work)
    assert got.agg(F.sum("rows")).first()[0] == data.count()


def test_the_first_arrival_counts_in_and_across_micro_batches(spark):
    # Made-up deliveries of three posts: the file order is not the order of arrival.
    day = dt.datetime(2025, 3, 1)
    landings = [[(1, 5, "later"), (1, 2, "first"), (2, 3, "only")], [(1, 6, "again"), (3, 8, "later"), (3, 7, "first")]]
    work = tempfile.mkdtemp(prefix="run-")
    stream = None
    for checkpoint, landing in [("cp", landings[0]), ("cp", landings[1]), ("lost", [])]:
        rows = [(post, day, day + dt.timedelta(hours=hour), text, None) for post, hour, text in landing]
        spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = stream or post_stream(spark, f"{work}/landing", f"{work}/control")
        # The last run has lost its progress and sees all posts again.
        run_first_arrivals(stream, lambda df: df.select("post_id", "text"), f"{work}/sink", f"{work}/{checkpoint}")
    end_input(spark, f"{work}/control")
    run_first_arrivals(stream, lambda df: df.select("post_id", "text"), f"{work}/sink", f"{work}/cp")
    found = sorted(tuple(r) for r in spark.read.parquet(f"{work}/sink").collect())
    assert found == [(1, "first"), (2, "only"), (3, "first")]


def test_scored_posts_are_the_first_to_arrive(spark, data_root):
    folder = f"{data_root}/odd"
    raw = spark.read.parquet(f"{folder}/posts.parquet").toPandas()
    first = raw.groupby("post_id").arrived_at.min()
    deliveries = {(r.post_id, r.posted_at, r.sentiment) for r in raw.itertuples() if r.arrived_at == first[r.post_id]}
    scored = posts.post_stream_sentiment(spark, folder).toPandas()
    assert len(scored) and scored.post_id.is_unique
    assert all((r.post_id, r.posted_at, r.sentiment) in deliveries for r in scored.itertuples())
