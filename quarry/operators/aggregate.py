"""Counting and averaging per key.

All of these plan as a partial aggregate before the shuffle and a final one
after it, so a key that holds a large share of the rows is combined on the map
side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "cnt") -> DataFrame:
    """Number of rows per key, as ``bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_count_mean(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``total`` (sum of non-null ``value``), ``cnt`` (their number),
    ``avg_rating`` (``total div cnt``, the mean rounded toward zero as integer
    division does) and ``mean_rating`` (the exact mean)."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias("total"), F.count(F.lit(1)).alias("cnt"))
        .withColumn("avg_rating", F.expr("total div cnt"))
        .withColumn("mean_rating", F.col("total") / F.col("cnt"))
    )

