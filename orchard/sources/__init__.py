"""Readers for delimited exports, as files or as landed text lines."""

from orchard.sources.files import read_csv, write_csv
from orchard.sources.lines import (
    classify_lines,
    parse_header_named,
    parse_positional,
    read_audit,
)

__all__ = [
    "classify_lines",
    "parse_header_named",
    "parse_positional",
    "read_audit",
    "read_csv",
    "write_csv",
]
