"""Keyed tables that take upserts without touching what is already stored.

A merge writes its rows to a folder of its own and then adds one row to the
table's list of commits; a reader joins the committed folders and keeps the
winning row of every key.  A job that stops midway leaves an uncommitted folder
that nobody reads, and merging the same rows again changes nothing.  After
``COMPACT_AFTER`` merges the current content is written as a snapshot, from which
readers start.  Nothing is ever deleted; folders older than the last snapshot can
be removed once no reader uses them.

The commits also hold the key columns, so a reader needs only the path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACT_AFTER = 20
_SEQ = "_seq"
_COMMITS = "seq long, folder string, snapshot boolean, keys array<string>, newer array<string>"


def _commits(spark: SparkSession, path: str, before: int | None = None) -> list[Row]:
    """The last snapshot and the merges after it, of those numbered under ``before``;
    a few rows."""
    try:
        # Resolving the relation checks that the folder exists.
        found = spark.read.schema(_COMMITS).parquet(f"{path}/commits").collect()
    except AnalysisException:
        return []
    found = [c for c in found if before is None or c["seq"] < before]
    snapshots = [c for c in found if c["snapshot"]]
    if not snapshots:
        return found
    last = max(snapshots, key=lambda c: c["seq"])
    return [last, *(c for c in found if not c["snapshot"] and c["seq"] > last["seq"])]


def _commit(rows: DataFrame, path: str, seq: int, snapshot: bool, keys: Sequence[str], newer: Sequence[str]) -> None:
    folder = f"{path}/rows/{uuid.uuid4().hex}"
    rows.withColumn(_SEQ, F.lit(seq).cast("long")).write.parquet(folder)
    entry = rows.sparkSession.createDataFrame([(seq, folder, snapshot, list(keys), list(newer))], _COMMITS)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Current content of a keyed table, or None when nothing was committed.  With
    ``before`` it is the content that merge number ``before`` found, so that a
    repeated merge can start from the same rows as the first time."""
    live = _commits(spark, path, before)
    if not live:
        return None
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(_SEQ, T.LongType())]))
    rows = rows.parquet(*(c["folder"] for c in live))
    if len(live) == 1:
        return rows.drop(_SEQ)
    keys, newer = live[-1]["keys"], live[-1]["newer"]
    values = [c for c in schema.names if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*newer, _SEQ)).alias("_win")
    return rows.groupBy(*keys).agg(winner).select(
        *(F.col(c) if c in keys else F.col(f"_win.{c}").alias(c) for c in schema.names)
    )


def merge_keyed(
    updates: DataFrame, path: str, keys: Sequence[str], newer: Sequence[str] = (), seq: int | None = None
) -> None:
    """Upsert ``updates`` into the table at ``path``.

    Every key of ``updates`` should appear once.  With ``newer`` empty an update
    replaces the stored row; otherwise the row with the greater ``newer`` values
    wins and an update wins ties.  ``seq`` orders merges and defaults to the next
    number; a stream passes its batch number, so a repeated batch keeps its place.
    """
    spark = updates.sparkSession
    live = _commits(spark, path)
    last = max((c["seq"] for c in live), default=-1)
    seq = last + 1 if seq is None else seq
    _commit(updates, path, seq, False, keys, newer)
    if len(live) >= COMPACT_AFTER:
        current = read_keyed(spark, path, updates.schema)
        _commit(current, path, max(seq, last), True, keys, newer)
