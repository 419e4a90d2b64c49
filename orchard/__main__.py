"""Run one job from the command line and write its result as Parquet.

    python -m orchard credit_default_rate_by_sex /data/exports /data/reports/by_sex
    python -m orchard --list

The input folder holds the raw tables as ``<table>.parquet``; the output path
must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orchard.plans import campaign, cars, credit, flowers, fuel, messages, posts, ratings

MODULES = [credit, campaign, cars, fuel, flowers, messages, ratings, posts]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orchard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.folder or not args.output:
        parser.error("give a job name, an input folder and an output path")
    spark = SparkSession.builder.appName(f"orchard-{args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
