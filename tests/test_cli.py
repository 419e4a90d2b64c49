"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from orchard.__main__ import jobs, main


def test_runs_a_job_to_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "by_sex")
    assert main(["credit_default_rate_by_sex", sf0001, out]) == 0
    assert spark.read.parquet(out).count() >= 1
