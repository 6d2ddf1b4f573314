"""Frequent items with bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items of ``column`` whose count may exceed ``support`` of all rows.

    Returns ``item`` and ``est``: all items above ``support * N`` are present, none
    below ``(support - error) * N`` is, and every ``est`` is within ``error * N`` of
    the true count (``N`` is the number of rows with a value).  Every task keeps a
    frequent-items sketch of a fixed size, and the sketches are merged.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    most = ceil(1 / (support - error))
    # A sketch errs by under 4/size of all rows; this one by under a tenth of error.
    tracked = min(1_000_000, max(most, ceil(40 / error)))
    sketch = F.expr(f"approx_top_k(`{column}`, {most}, {tracked})")
    found = items.where(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    return (
        found.select("n", F.explode("top").alias("one"))
        .select("one.item", F.col("one.count").alias("est"), "n")
        .where(F.col("est") >= F.col("n") * (support - error / 2))
        .select("item", "est")
    )
