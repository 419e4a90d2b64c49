"""Reading and writing delimited files, with small files written by the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from orchard.functions.columns import numeric_columns
from orchard.sources.files import read_csv, write_csv

SCHEMA = T.StructType(
    [
        T.StructField("mpg", T.DoubleType()),
        T.StructField("displacement", T.DoubleType()),
        T.StructField("cylinders", T.DoubleType()),
        T.StructField("name", T.StringType()),
    ]
)


def _file(text: str, name: str = "part.csv") -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_declared_schema_binds_by_position_with_null_marker(spark):
    # The header names two columns in the other order; fields bind by position.
    path = _file("MPG,CYLINDERS,DISPLACEMENT,NAME\n18,8,307,car a\n15,?,350,car b\n")
    rows = read_csv(spark, path, schema=SCHEMA, header=True, null_value="?").collect()
    assert [tuple(r) for r in rows] == [(18.0, 8.0, 307.0, "car a"), (15.0, None, 350.0, "car b")]
    assert numeric_columns(read_csv(spark, path, schema=SCHEMA, header=True)) == ["mpg", "displacement", "cylinders"]


def test_drop_malformed_judges_whole_record(spark):
    path = _file("MPG,A,B,NAME\n18,8,307,ok\n15,8\n14,8,300,x,extra\nabc,1,2,y\n13,1,2,\"q,r\"\n")
    df = read_csv(spark, path, schema=SCHEMA, header=True, drop_malformed=True)
    assert sorted(tuple(r) for r in df.collect()) == [(13.0, 1.0, 2.0, "q,r"), (18.0, 8.0, 307.0, "ok")]
    assert df.select("mpg").count() == 2


def test_header_names_and_other_separator(spark):
    path = _file('age;"marital";y\n30;single;no\n41;"married";yes\n')
    df = read_csv(spark, path, header=True, sep=";")
    assert df.columns == ["age", "marital", "y"]
    assert [tuple(r) for r in df.collect()] == [("30", "single", "no"), ("41", "married", "yes")]


def test_headerless_round_trip_keeps_every_field(spark):
    # Made-up messages with the awkward characters real exports carry.
    rows = [
        ("1", "ham", 'say "hi", then\nleave'),
        ("2", None, "  padded\ttext  "),
        ("3", "spam", "café 東京 🎉"),
        ("4", "ham", ""),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(df, out)
    back = read_csv(spark, out, multiline=True)
    assert back.columns == ["_c0", "_c1", "_c2"]
    got = sorted(tuple(r) for r in back.collect())
    assert got[:3] == rows[:3]
    assert got[3][:2] == ("4", "ham") and got[3][2] in ("", None)


def test_every_file_header_is_skipped_and_marker_is_null(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b")] + [T.StructField("n", T.IntegerType())])
    path = _file("A,B,N\nx,?,1\n?,y,?\nx,y,z\nx,y\n", "part-0.csv")
    with open(os.path.join(path, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("B,A,N\nu,v,2\n")  # another order, so another line
    rows = read_csv(spark, path, schema=schema, header=True, null_value="?", drop_malformed=True).collect()
    assert {tuple(r) for r in rows} == {("x", None, 1), (None, "y", None), ("u", "v", 2)}


def test_carriage_returns_survive_a_round_trip(spark):
    text = "one\r\ntwo\rthree\nfour"
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(spark.createDataFrame([("1", text)], "a string, b string"), out)
    assert read_csv(spark, out, multiline=True, line_sep="\n").first()[1] == text
