"""Readers for the project's tables and for raw delimited text."""

from quarry.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from quarry.sources.text import parse_delimited, read_lines

__all__ = [
    "SCHEMAS",
    "parse_delimited",
    "read_lines",
    "read_table",
    "read_table_stream",
    "table_path",
]
