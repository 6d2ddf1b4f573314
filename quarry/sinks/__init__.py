"""Writers: Parquet tables, quarantine folders, keyed upserts and JDBC."""

from quarry.sinks.files import read_written, write_table
from quarry.sinks.jdbc import append_by_position, rename_by_position
from quarry.sinks.keyed import merge_keyed, read_keyed

__all__ = [
    "append_by_position",
    "merge_keyed",
    "read_keyed",
    "read_written",
    "rename_by_position",
    "write_table",
]
