"""Scratch folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from orchard import workspace


def test_fresh_folders_are_unique_and_shared(spark):
    root = workspace.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = workspace.fresh_folder(spark, "x"), workspace.fresh_folder(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
