"""Joining each row to the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.sessions import time_slot


def latest_before(
    left: DataFrame, right: DataFrame, key: str, at: str, fields: Sequence[str], at_name: str, block_seconds: int
) -> DataFrame:
    """Add to every row of ``left`` the ``fields`` and time (as ``at_name``) of the
    latest row of ``right`` with the same ``key`` whose time ``at`` is strictly
    earlier, however long before; null where there is none.

    Of ``right`` rows at the same time the one with the greatest ``fields`` wins.
    Rows of ``left`` without a key or time stay unmatched.

    No rows are paired.  Both sides are put in one order and each row takes the last
    value before it.  A key is ordered in blocks of ``block_seconds``: the last value
    of every block is carried into the next ones as one row, so a key with a large
    share of all rows is spread over many tasks.
    """
    value = F.struct(F.col(at).alias("_at"), *fields)
    found = right.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), time_slot(F.col(at), block_seconds).alias("_block"), value.alias("_value")
    )
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    rows = left.where(usable).select(
        F.col(key).alias("_key"),
        time_slot(F.col(at), block_seconds).alias("_block"),
        F.unix_micros(at).alias("_order"),
        F.struct(*left.columns).alias("_row"),
    )
    # What is known when each block begins.
    ends = (
        found.groupBy("_key", "_block").agg(F.max("_value").alias("_value"))
        .unionByName(rows.select("_key", "_block").distinct(), allowMissingColumns=True)
        .groupBy("_key", "_block").agg(F.max("_value").alias("_value"))
    )
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_block", F.max("_value").over(earlier).alias("_value")).where("_value IS NOT NULL")
    values = found.unionByName(carried).withColumn("_order", F.unix_micros("_value._at"))
    before = Window.partitionBy("_key", "_block").orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    matched = (
        rows.unionByName(values, allowMissingColumns=True)
        .withColumn("_last", F.max("_value").over(before))
        .where("_row IS NOT NULL")
        .select("_row.*", *[F.col(f"_last.{f}").alias(f) for f in fields], F.col("_last._at").alias(at_name))
    )
    return matched.unionByName(left.where(~usable), allowMissingColumns=True)
