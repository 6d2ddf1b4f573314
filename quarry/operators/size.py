"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Lookup tables here are a few narrow
# columns, so this stays well under executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count ``rows`` is within
    ``limit``; otherwise leave it to a shuffle join, where adaptive execution
    splits skewed partitions."""
    return F.broadcast(df) if rows <= limit else df
