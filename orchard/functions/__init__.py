"""Column expressions: flags, recodes, number parsing, rounding and vectors."""

from orchard.functions.columns import (
    flag,
    indicators,
    normalize_codes,
    numeric_columns,
    parse_number,
    recode,
    round_half_even,
    round_half_up,
    row_mean_abs,
)
from orchard.functions.vectors import assemble, vector_to_columns

__all__ = [
    "assemble",
    "flag",
    "indicators",
    "normalize_codes",
    "numeric_columns",
    "parse_number",
    "recode",
    "round_half_even",
    "round_half_up",
    "row_mean_abs",
    "vector_to_columns",
]
