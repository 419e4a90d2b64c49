"""Scalar column expressions used to clean and encode raw fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  None of them throws under ANSI mode:
text that is not a number becomes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number with optional sign, fraction and exponent, and
# optional surrounding white space.  Words such as NaN or Infinity, and
# suffixes like "1d", are not numbers here.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text to double; anything that is not a plain number gives NULL, never an error."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def flag(c: str | Column, value: str | float, invert: bool = False) -> Column:
    """1.0 on an exact, case-sensitive match, else 0.0 (``invert`` swaps them).

    NULL never matches, so it gives 0.0, or 1.0 when inverted.
    """
    hit, miss = (0.0, 1.0) if invert else (1.0, 0.0)
    return F.when(_col(c) == F.lit(value), F.lit(hit)).otherwise(F.lit(miss))


def indicators(c: str | Column, values: Mapping[str, str]) -> list[Column]:
    """One 0/1 column per listed category, named by the mapping's keys.

    No category is dropped; a value outside the list gives all zeros.
    """
    return [flag(c, v).alias(name) for name, v in values.items()]


def recode(c: str | Column, mapping: Mapping[object, object], default: object) -> Column:
    """Map codes to values; unmatched codes and NULL take ``default``."""
    c = _col(c)
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    first_key, first_value = items[0]
    expr = F.when(c == F.lit(first_key), F.lit(first_value))
    for key, value in items[1:]:
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default))


def normalize_codes(c: str | Column, codes: Mapping[str, float]) -> Column:
    """Unify a mixed text column: listed codes map to numbers, anything else is parsed.

    Text that is neither a listed code nor a number gives NULL.
    """
    c = _col(c)
    expr = None
    for text, number in codes.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(text), F.lit(float(number)))
    return parse_number(c) if expr is None else expr.otherwise(parse_number(c))


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round with ties away from zero (12.5 gives 13)."""
    return F.round(_col(c), scale)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Round with ties to even (2.5 gives 2; with scale -1, 25 gives 20)."""
    return F.bround(_col(c), scale)


def row_mean_abs(cols: Sequence[str | Column]) -> Column:
    """Mean absolute value across columns; any NULL makes the result NULL."""
    total = None
    for c in cols:
        term = F.abs(_col(c))
        total = term if total is None else total + term
    return total / F.lit(float(len(cols)))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of a table, in order (schema only; no job runs)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
