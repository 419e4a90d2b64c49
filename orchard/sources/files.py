"""Reading and writing delimited files with Spark's CSV source and sink.

``read_csv`` covers the layouts exports come in: a declared schema bound by
position with the header skipped, names taken from the header with every
column a string, or no header at all (columns ``_c0``, ``_c1``, ...), with any
separator and a NULL marker such as ``?``.  Malformed records can be dropped;
that verdict is taken on the whole line (see :mod:`orchard.sources.lines`), not
only on the columns a query happens to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.sources.lines import CORRUPT, typed_record


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = False,
    sep: str = ",",
    null_value: str | None = None,
    drop_malformed: bool = False,
    quote: str = '"',
    escape: str = '"',
    multiline: bool = False,
    enforce_schema: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read delimited files.

    With ``schema`` the fields bind by position.  ``enforce_schema=False`` makes
    Spark check the header names against the schema instead.  Without a schema
    every column is a string, named from the header or by position.
    ``drop_malformed`` keeps only records with the declared number of fields
    that parse as their types; it needs a schema.  With ``line_sep`` only that
    string ends a record, and other line breaks in a field stay as they are.
    """
    if drop_malformed and schema is None:
        raise ValueError("drop_malformed needs a declared schema")
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", escape)
        .option("multiLine", multiline)
        .option("enforceSchema", enforce_schema)
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if drop_malformed:
        # Read as text first, so that the verdict is taken on all fields and not
        # only on those that a later step selects.
        names = [*schema.names, CORRUPT]
        as_text = T.StructType([T.StructField(name, T.StringType()) for name in names])
        parsed = reader.schema(as_text).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
        verdict = F.transform(
            F.array(F.struct(*names)),
            lambda p: F.struct(*(x.alias(n) for n, x in zip(("valid", "record"), typed_record(p, schema, null_value)))),
        )
        return parsed.select(F.inline(verdict)).filter("valid").select("record.*")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(
    df: DataFrame, path: str, header: bool = False, sep: str = ",", null_value: str | None = None
) -> None:
    """Write delimited files that read back field for field.

    Every field is quoted and a quote is escaped by doubling it, so commas,
    quotes, line breaks and leading or trailing spaces survive.  NULL is
    written as ``null_value``, or else as an empty unquoted field and the empty
    string as ``""``.
    """
    writer = df.write.mode("errorifexists")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    (
        writer
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
