"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "credit_lines", "campaign_lines", "messages", "posts", "car_specs",
    "fuel_records", "flower_samples", "ratings",
]


# DuckDB column types and the Spark types they must match.
SPARK_TYPE = {
    "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "INTEGER": "int",
    "BOOLEAN": "boolean", "VARCHAR[]": "array<string>", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def duckdb_types(folder: str, sql: str) -> list[tuple[str, str]]:
    rows = _connect(folder).execute(f"DESCRIBE {sql}").fetchall()
    return [(r[0], SPARK_TYPE.get(r[1], r[1])) for r in rows]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, int)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, digits) + 0.0
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, folder: str, sql: str, digits: int = 6) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    spark_types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == duckdb_types(folder, sql)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
