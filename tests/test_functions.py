"""Column expressions and line parsing on small rows built here, odd cases included."""

from __future__ import annotations

from pyspark.sql import types as T

from orchard.functions.columns import (
    flag,
    indicators,
    normalize_codes,
    parse_number,
    recode,
    round_half_even,
    round_half_up,
    row_mean_abs,
)
from orchard.sources.lines import classify_lines, parse_header_named, read_audit


def test_parse_number_never_throws(spark):
    df = spark.createDataFrame([(" 12 ",), ("?",), ("12O00",), ("n/a",), ("",), (None,), ("-3.5e2",), ("NaN",)], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [12.0, None, None, None, None, None, -350.0, None]


def test_mixed_codes(spark):
    df = spark.createDataFrame([("M",), ("F",), ("1",), ("2",), ("x",), (None,), ("m",)], "s string")
    got = [r[0] for r in df.select(normalize_codes("s", {"M": 1.0, "F": 2.0})).collect()]
    assert got == [1.0, 2.0, 1.0, 2.0, None, None, None]


def test_flags_and_indicators(spark):
    df = spark.createDataFrame([("single",), ("Single",), (None,), ("widowed",)], "m string")
    rows = df.select(
        flag("m", "single").alias("f"),
        flag("m", "single", invert=True).alias("g"),
        *indicators("m", {"s": "single", "w": "widowed"}),
    ).collect()
    assert [tuple(r) for r in rows] == [(1.0, 0.0, 1.0, 0.0), (0.0, 1.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0), (0.0, 1.0, 0.0, 1.0)]


def test_recode_default_absorbs_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (7.0,), (None,)], "c double")
    got = [r[0] for r in df.select(recode("c", {1.0: "Single", 2.0: "Married"}, "Others")).collect()]
    assert got == ["Single", "Married", "Others", "Others"]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(12.5, 0.5), (37.5, 1.5), (2.5, 2.5)], "a double, b double")
    rows = df.select(round_half_up("a"), round_half_even("b")).collect()
    assert [tuple(r) for r in rows] == [(13.0, 0.0), (38.0, 2.0), (3.0, 2.0)]
    ages = spark.createDataFrame([(25.0,), (26.0,), (35.0,), (45.0,)], "age double")
    assert [r[0] for r in ages.select(round_half_even("age", -1)).collect()] == [20.0, 30.0, 40.0, 40.0]


def test_row_mean_abs_null_propagates(spark):
    df = spark.createDataFrame([(-2.0, 1.0, 3.0), (1.0, None, 1.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean_abs(["a", "b", "c"])).collect()] == [2.0, None]


SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)


def test_classify_lines_judges_whole_record(spark):
    lines = spark.createDataFrame(
        [
            (1, "f", 1, "ID,CODE,Y,X"),
            (2, "f", 2, "1,M,2.5,3"),
            (3, "f", 3, ""),
            (4, "f", 4, "2,F,1"),
            (5, "f", 5, "3,F,1,2,9"),
            (6, "f", 6, "4,F,n/a,2"),
            (7, "f", 7, '5,"a,b",",",'),
            (8, "f", 8, '6,"x ""q""",,7'),
            (9, "f", 9, "99999999999,F,1,2"),
            (10, "g", 1, "ID,CODE,X,Y"),
            (11, "g", 2, "7,?,12O00,1"),
        ],
        "line_id long, file_name string, line_no int, line string",
    )
    classified = classify_lines(lines, SCHEMA)
    kinds = {r.line_id: r.kind for r in classified.select("line_id", "kind").collect()}
    assert kinds == {
        1: "header", 2: "kept", 3: "empty", 4: "dropped", 5: "dropped", 6: "dropped",
        7: "dropped", 8: "kept", 9: "dropped", 10: "header", 11: "dropped",
    }
    kept = {r.line_id: r.record for r in classified.filter("kind = 'kept'").collect()}
    assert tuple(kept[2]) == (1, "M", 2.5, 3.0)
    assert tuple(kept[8]) == (6, 'x "q"', None, 7.0)
    # The verdict does not change when a later step reads one column only.
    assert classified.filter("kind = 'kept'").select("line_id").count() == 2
    audit = {r.file_name: tuple(r)[1:] for r in read_audit(classified).collect()}
    assert audit == {"f": (9, 1, 1, 2, 5), "g": (2, 1, 0, 0, 1)}


def test_header_named_binding_follows_each_file(spark):
    lines = spark.createDataFrame(
        [
            (1, "a", 1, '"age";"y"'),
            (2, "a", 2, '30;"no"'),
            (3, "b", 1, "y;age"),
            (4, "b", 2, "yes;41"),
            (5, "b", 3, ""),
            (6, "b", 4, 'no;"5;0"'),
        ],
        "line_id long, file_name string, line_no int, line string",
    )
    rows = parse_header_named(lines, ["age", "y"], sep=";", keep=["line_id"]).orderBy("line_id").collect()
    assert [tuple(r) for r in rows] == [(2, "30", "no"), (4, "41", "yes"), (6, "5;0", "no")]

