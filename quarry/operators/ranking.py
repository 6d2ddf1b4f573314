"""Top-k rows overall and per group.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge.  ``top_k_per_group`` uses
``row_number`` with a filter, which Spark turns into a ``WindowGroupLimit`` on
both sides of the shuffle, so a hot group is cut to k rows per task before it
moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rnk",
    dense: bool = False,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    With ``dense=False`` tied rows take separate places (``row_number``); the
    order should end in a unique column so the result is deterministic.  With
    ``dense=True`` rows tied on the order share a rank and ranks have no gaps.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranker = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_name, ranker.over(window)).where(F.col(rank_name) <= k)


def top_distinct_scores_per_group(
    df: DataFrame, group: Sequence[str], score: str, item: str, k: int, rank_name: str = "rnk"
) -> DataFrame:
    """Per group, the ``k`` largest distinct values of ``score``, each with the
    smallest ``item`` that has it.  Items tied on the score collapse into one
    row, which is what a sorted set keyed on the score alone keeps."""
    collapsed = df.groupBy(*group, score).agg(F.min(item).alias(item))
    return top_k_per_group(collapsed, group, [F.desc(score)], k, rank_name)


def nest_ranked(
    ranked: DataFrame, group: Sequence[str], rank_name: str, fields: Sequence[str], name: str
) -> DataFrame:
    """One row per group with its ranked rows nested in ``name``, an array of
    structs ordered by rank.  Apply after a top-k so each array stays small."""
    return ranked.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(rank_name, *fields))).alias(name)
    )
