"""Connected groups of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import settled


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; repeats, self
    links and either direction are allowed, links with a null end are ignored.
    Returns ``node`` and ``root``, one row per node that has a link to another.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows.  Links never outgrow their first number, the
    rounds grow with the logarithm of the longest path, and a node with very
    many links is only ever aggregated to a minimum and joined, never gathered.
    """
    current = settled(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = _signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        raised = (
            both.where(F.col("v") > F.col("u"))
            .join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        lowest = raised.groupBy("u").agg(F.min("v").alias("m"))
        lowered = raised.join(lowest, "u").select(
            F.explode(
                F.array(
                    F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                    F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                )
            ).alias("e")
        )
        current = settled(lowered.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct())
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _signature(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them, equal only when a
    round has changed nothing."""
    row = links.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
        F.bit_xor(F.xxhash64("v", "u")),
    ).first()
    return tuple(row)
