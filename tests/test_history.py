"""Versions of keyed records, begun at once and extended batch by batch."""

from __future__ import annotations

from orchard.operators.history import extend_history

COLUMNS = "id long, day int, line long, a double, b double"


def _versions(history):
    rows = history.selectExpr("id", "version", "first.line", "last.day", "records", "is_current", "changed", "a", "b")
    return sorted((tuple(r) for r in rows.collect()), key=lambda r: r[:2])


def test_a_history_extended_by_later_batches_equals_one_made_at_once(spark):
    days = [
        [(1, 1, 10, 5.0, None), (2, 1, 11, 1.0, 1.0), (None, 1, 12, 1.0, 1.0)],
        [(1, 2, 20, 5.0, None), (1, 2, 21, 6.0, 7.0)],
        [(1, 3, 30, 5.0, None), (3, 3, 31, None, None), (3, 3, 32, None, None)],
    ]
    want = [
        (1, 1, 10, 2, 2, False, [], 5.0, None),
        (1, 2, 21, 2, 1, False, ["a", "b"], 6.0, 7.0),
        (1, 3, 30, 3, 1, True, ["a", "b"], 5.0, None),
        (2, 1, 11, 1, 1, True, [], 1.0, 1.0),
        (3, 1, 31, 3, 2, True, [], None, None),
    ]
    at_once = spark.createDataFrame([row for day in days for row in day], COLUMNS)
    assert _versions(extend_history(None, at_once, "id", ["day", "line"], ["a", "b"])) == want
    history = None
    for day in [*days, []]:
        history = extend_history(history, spark.createDataFrame(day, COLUMNS), "id", ["day", "line"], ["a", "b"])
    assert _versions(history) == want
