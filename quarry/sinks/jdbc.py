"""Appending rows to an existing database table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_by_position(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Give ``df``'s columns the target table's names, matched by position."""
    if len(target_columns) != len(df.columns):
        raise ValueError(
            f"table has {len(target_columns)} columns, rows have {len(df.columns)}"
        )
    return df.select(*[F.col(c).alias(t) for c, t in zip(df.columns, target_columns)])


def append_by_position(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    connections: int | None = None,
) -> None:
    """Append ``df`` to the existing table ``table``, column by column in
    order, whatever the target's column names are.

    Spark's JDBC writer matches by name, so the target's names are read first
    (a query that returns no rows) and ``df`` is renamed to them.  Rows are
    sent in batches of ``batch_size`` from at most ``connections`` partitions
    at once.  Each run appends again; delivery is at least once.
    """
    properties = dict(properties or {})
    spark = df.sparkSession
    target = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties)
    out = rename_by_position(df, target.columns)
    if connections:
        out = out.coalesce(connections)
    properties.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode="append", properties=properties)
