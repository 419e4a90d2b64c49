"""Parse delimited exports that were landed one text line per row.

A landed export keeps the file name, the 1-based line number and the raw line
text.  Line 1 of every file is its header.  Parsing is Spark's own CSV record
parser (``from_csv``), applied per row, so it is a narrow transformation: no
shuffle, whatever the number of files or lines.

Malformed records are judged on the whole record (field count and every
declared type), independently of which columns a later step reads, because the
verdict is computed from the full line into an explicit column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import NUMBER_PATTERN

CORRUPT = "_corrupt_record"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

HEADER = "header"
EMPTY = "empty"
KEPT = "kept"
DROPPED = "dropped"


def _csv_options(sep: str, quote: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": quote,
        "escape": quote,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
    }


_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def _all_match(texts: list[Column], pattern: str) -> Column:
    """Every text is NULL, empty, or matches ``pattern`` (one higher-order check per row)."""
    if not texts:
        return F.lit(True)
    return F.forall(F.array(*texts), lambda x: x.isNull() | (x == "") | x.rlike(pattern))


def typed_record(parsed: Column, schema: T.StructType, null_value: str | None = None) -> tuple[Column, Column]:
    """(whether all fields parse as their types, the typed record) of a record read as text.

    ``parsed`` also has the field ``CORRUPT``, which is set where the number of
    fields is wrong.
    """
    integral = [f for f in schema.fields if isinstance(f.dataType, _INTEGRAL)]
    fractional = [f for f in schema.fields if not isinstance(f.dataType, (T.StringType, *_INTEGRAL))]
    text = {f.name: parsed.getField(f.name) for f in schema.fields}
    if null_value is not None:
        text = {name: F.nullif(t, F.lit(null_value)) for name, t in text.items()}

    def value(f: T.StructField) -> Column:
        t = text[f.name]
        return F.when(t != "", t if isinstance(f.dataType, T.StringType) else t.try_cast(f.dataType))

    valid = (
        parsed.getField(CORRUPT).isNull()
        & _all_match([text[f.name] for f in fractional], NUMBER_PATTERN)
        & _all_match([text[f.name] for f in integral], INTEGER_PATTERN)
    )
    for f in integral:
        t = text[f.name]
        valid = valid & (t.isNull() | (t == "") | t.try_cast(f.dataType).isNotNull())
    return valid, F.struct(*[value(f).alias(f.name) for f in schema.fields])


def classify_lines(
    lines: DataFrame,
    schema: T.StructType,
    sep: str = ",",
    quote: str = '"',
    line_col: str = "line",
    line_no_col: str = "line_no",
    null_value: str | None = None,
) -> DataFrame:
    """Parse every line by a declared schema, bound by position.

    Adds ``record`` (the typed fields) and ``kind``: ``header`` for line 1,
    ``empty`` for a line with no characters, ``kept`` for a record whose field
    count equals the schema's and whose every non-empty field parses as its
    type, and ``dropped`` otherwise.  Empty fields, and those equal to
    ``null_value``, are NULL and do not drop a record.  Numbers are plain decimals (see
    :data:`orchard.functions.columns.NUMBER_PATTERN`); integers must also fit
    their type.
    """
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    raw = F.from_csv(F.col(line_col), as_text.simpleString(), _csv_options(sep, quote))

    def verdict(parsed: Column) -> Column:
        valid, record = typed_record(parsed, schema, null_value)
        kind = (
            F.when(F.col(line_no_col) == 1, F.lit(HEADER))
            .when(F.col(line_col) == "", F.lit(EMPTY))
            .when(valid, F.lit(KEPT))
            .otherwise(F.lit(DROPPED))
        )
        return F.struct(kind.alias("kind"), record.alias("record"))

    # The parsed line is bound once as a lambda argument and emitted by a
    # generator.  The optimizer pushes no filter on ``kind`` or ``record``
    # below a generator, so the CSV parse runs once per line instead of once
    # per field a later filter mentions.
    verdicts = F.transform(F.array(raw), verdict)
    return lines.select(*lines.columns, F.inline(verdicts)).select(*lines.columns, "record", "kind")


def parse_positional(
    lines: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = (),
    sep: str = ",",
    quote: str = '"',
    line_col: str = "line",
    line_no_col: str = "line_no",
) -> DataFrame:
    """The kept records of a landed export as typed columns, plus the ``keep`` columns."""
    classified = classify_lines(lines, schema, sep, quote, line_col, line_no_col)
    return classified.filter(F.col("kind") == KEPT).select(
        *keep, *[F.col("record").getField(f.name).alias(f.name) for f in schema.fields]
    )


def read_audit(classified: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: all lines, headers, empty lines, kept and dropped records."""

    def count_kind(kind: str, name: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(name)

    return classified.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        count_kind(HEADER, "header_lines"),
        count_kind(EMPTY, "empty_lines"),
        count_kind(KEPT, "kept_records"),
        count_kind(DROPPED, "dropped_records"),
    )


def quarantine(classified: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
               line_col: str = "line") -> DataFrame:
    """The dropped records, with their file and line number, for inspection or replay."""
    return classified.filter(F.col("kind") == DROPPED).select(file_col, line_no_col, line_col)


def parse_header_named(
    lines: DataFrame,
    fields: Sequence[str],
    sep: str = ",",
    quote: str = '"',
    keep: Sequence[str] = (),
    file_col: str = "file_name",
    line_col: str = "line",
    line_no_col: str = "line_no",
) -> DataFrame:
    """Records of a landed export, with fields bound by the names in each file's header.

    Every field is a string (quotes removed).  Line 1 of each file names the
    fields; empty lines yield nothing; every other line yields one row.  The
    result has the ``keep`` columns and one string column per requested field,
    NULL where the file's header lacks that name.
    """
    headers = lines.filter(F.col(line_no_col) == 1)
    width = headers.select(F.max(F.size(F.split(F.col(line_col), _regex_literal(sep))))).first()[0]
    width = int(width or 0) + 1
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    opts = {"sep": sep, "quote": quote, "escape": quote}

    def to_array(parsed: Column) -> Column:
        return F.array(*[parsed.getField(f"_c{i}") for i in range(width)])

    header_names = to_array(F.from_csv(F.col(line_col), positional.simpleString(), opts))
    # Per file, the position of each requested field in its header (0 when
    # absent), so binding a record is an array lookup, not a map per row.
    positions = headers.select(
        F.col(file_col).alias("_header_file"),
        *[F.array_position(header_names, F.lit(f)).cast("int").alias(f"_pos{i}") for i, f in enumerate(fields)],
    )
    body = lines.filter((F.col(line_no_col) > 1) & (F.col(line_col) != "")).withColumn(
        "_values", to_array(F.from_csv(F.col(line_col), positional.simpleString(), opts))
    )
    # One header row per file: small enough to broadcast for Spark to choose, or
    # a shuffle join whose skewed partitions (one file holding many lines)
    # adaptive execution splits.
    joined = body.join(positions, body[file_col] == positions["_header_file"], "left")
    return joined.select(
        *keep, *[F.get(F.col("_values"), F.col(f"_pos{i}") - 1).alias(f) for i, f in enumerate(fields)]
    )


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)

