"""Interval tables: making ranges disjoint, labelling keys, finding overlaps.

Spark has no interval join; ``key BETWEEN lo AND hi`` alone plans a nested
loop over every (row, range) pair.  These operators add an equality key: each
range is listed once per fixed-width *bucket* of the key space it touches
(``key >> bits``), and a key only meets the ranges of its own bucket.  The
bucket width is chosen from the ranges themselves so the expanded table stays
within a small multiple of the range count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.size import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Candidate bucket widths, in bits, tried from the finest.
BUCKET_BITS = (16, 20, 24, 28, 32, 40, 48, 56, 62)


def _span(lo: Column, hi: Column, bits: int) -> Column:
    return F.shiftright(hi, bits) - F.shiftright(lo, bits) + F.lit(1)


def choose_bucket_bits(ranges: DataFrame, start: str, end: str) -> tuple[int, int]:
    """Finest bucket width whose expansion stays within ``2 * ranges + 65536``
    rows, with that expanded row count.  One small aggregate over ``ranges``."""
    lo, hi = F.col(start), F.col(end)
    row = ranges.agg(
        F.count(F.lit(1)).alias("n"),
        # Summed as doubles so absurdly wide ranges cannot overflow the count.
        *[F.sum(_span(lo, hi, b).cast("double")).alias(f"s{b}") for b in BUCKET_BITS],
    ).first()
    n = row["n"] or 0
    for bits in BUCKET_BITS:
        expanded = row[f"s{bits}"] or 0
        if expanded <= 2 * n + 65536:
            return bits, int(expanded)
    return BUCKET_BITS[-1], int(row[f"s{BUCKET_BITS[-1]}"] or 0)


def valid_ranges(ranges: DataFrame, start: str = "start_ip", end: str = "end_ip") -> DataFrame:
    """Ranges whose start does not exceed their end."""
    return ranges.where(F.col(start) <= F.col(end))


def normalize_ranges(
    ranges: DataFrame,
    start: str = "start_ip",
    end: str = "end_ip",
    order: Sequence[str] = ("province",),
    block_bits: int = 16,
) -> DataFrame:
    """Disjoint ranges in which every key keeps the label of the containing
    range that comes first in ``(start, end, *order)`` order.

    Inverted ranges are dropped.  Walking the ranges in that order, each start
    is raised to one above the greatest end seen before it, and ranges left
    empty are dropped.  The running maximum is computed in two levels so that
    no single task sees the whole table: per block of ``block_bits`` of the
    start, a block-level maximum is carried forward over the (small) table of
    blocks, and a running maximum runs within each block.
    """
    lo, hi = F.col(start), F.col(end)
    tagged = valid_ranges(ranges, start, end).withColumn("_blk", F.shiftright(lo, block_bits))
    carry = (
        tagged.groupBy("_blk")
        .agg(F.max(end).alias("_blk_max"))
        .select(
            "_blk",
            F.max("_blk_max")
            .over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )
    within = Window.partitionBy("_blk").orderBy(lo, hi, *[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = F.greatest(F.col("_prev"), F.col("_carry"))
    raised = F.when(seen.isNull(), lo).otherwise(F.greatest(lo, seen + F.lit(1)))
    return (
        tagged.withColumn("_prev", F.max(end).over(within))
        .join(carry, "_blk", "left")
        .withColumn(start, raised)
        .where(F.col(start) <= hi)
        .drop("_blk", "_prev", "_carry")
    )


def range_lookup(
    facts: DataFrame,
    key: str,
    ranges: DataFrame,
    payload: Sequence[str],
    defaults: dict[str, object] | None = None,
    start: str = "start_ip",
    end: str = "end_ip",
    broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
    size_from: DataFrame | None = None,
) -> DataFrame:
    """Add the ``payload`` columns of the range containing ``key`` to every
    row of ``facts``; rows in no range get ``defaults`` (or null).

    ``ranges`` must be disjoint (see ``normalize_ranges``), so each row gets at
    most one match and the row count is kept.  The expanded range table is
    broadcast when its checked size allows, so the fact table is never
    shuffled; beyond that it is an ordinary equi-join on the bucket, where
    adaptive execution splits a hot bucket.

    ``size_from`` may name a cheaper table whose ranges contain those of
    ``ranges`` (such as the raw ranges before ``normalize_ranges``); its
    expansion bounds the real one and is used to pick the bucket width.
    """
    defaults = defaults or {}
    bits, expanded = choose_bucket_bits(ranges if size_from is None else size_from, start, end)
    lo, hi = F.col(start), F.col(end)
    table = ranges.select(
        F.explode(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits))).alias("_rbkt"),
        lo.alias("_rlo"),
        hi.alias("_rhi"),
        *[F.col(c).alias(f"_r_{c}") for c in payload],
    )
    table = broadcast_if_small(table, expanded, broadcast_limit)
    keyed = facts.withColumn("_fbkt", F.shiftright(F.col(key), bits))
    cond = (F.col("_fbkt") == F.col("_rbkt")) & F.col(key).between(F.col("_rlo"), F.col("_rhi"))
    joined = keyed.join(table, cond, "left")
    labelled = [
        (F.coalesce(F.col(f"_r_{c}"), F.lit(defaults[c])) if c in defaults else F.col(f"_r_{c}")).alias(c)
        for c in payload
    ]
    kept = [F.col(c) for c in facts.columns if c not in payload]
    return joined.select(*kept, *labelled)


def range_overlaps(
    ranges: DataFrame,
    range_id: str = "range_id",
    start: str = "start_ip",
    end: str = "end_ip",
    broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Pairs of ranges sharing at least one key, with the shared count.

    Of two overlapping ranges, the one that starts later (or, at an equal
    start, has the larger id) starts inside the other.  So each pair is found
    exactly once by looking up every range's start among the other ranges,
    the same bucketed equi-join as ``range_lookup``; no pair of ranges that
    does not overlap is ever produced.
    """
    valid = valid_ranges(ranges, start, end)
    bits, expanded = choose_bucket_bits(valid, start, end)
    lo, hi = F.col(start), F.col(end)
    outer = valid.select(
        F.explode(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits))).alias("_abkt"),
        F.col(range_id).alias("_aid"),
        lo.alias("_alo"),
        hi.alias("_ahi"),
    )
    inner = valid.select(
        F.shiftright(lo, bits).alias("_bbkt"),
        F.col(range_id).alias("_bid"),
        lo.alias("_blo"),
        hi.alias("_bhi"),
    )
    outer = broadcast_if_small(outer, expanded, broadcast_limit)
    cond = (
        (F.col("_abkt") == F.col("_bbkt"))
        & F.col("_blo").between(F.col("_alo"), F.col("_ahi"))
        & ((F.col("_blo") > F.col("_alo")) | (F.col("_bid") > F.col("_aid")))
    )
    return inner.join(outer, cond, "inner").select(
        F.least("_aid", "_bid").alias("range_id_a"),
        F.greatest("_aid", "_bid").alias("range_id_b"),
        (F.least("_ahi", "_bhi") - F.col("_blo") + F.lit(1)).alias("overlap"),
    )
