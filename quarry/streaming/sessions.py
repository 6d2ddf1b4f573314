"""Sessions of users, kept up to date while their events stream in.

Events may come however late, and then extend a session or join two.  Each
micro-batch is therefore reduced to sessions of its own and merged with the stored
sessions of the same users.  A session swallowed by another stays in the keyed table
as a row with 0 events, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.sessions import time_slot, with_session_start
from quarry.sinks.keyed import merge_keyed, read_keyed
from quarry.sources.tables import read_table_stream
from quarry.streaming.jobs import _landing, _places, _run, _start

SESSION_GAP = 30 * 60  # seconds
SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)

# The final table (DuckDB dialect, over events).
STREAM_EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM e),
s AS (
  SELECT *, sum(CASE WHEN pause IS NULL OR pause >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts) AS session
  FROM p)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""


def sessions_of(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Sessions of ``events``, each row counted."""
    slots = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", time_slot(F.col("ts"), gap_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )
    return _summed(with_session_start(slots, ["user_id"], "slot", "first", "last", gap_seconds))


def _summed(parts: DataFrame) -> DataFrame:
    """Parts of sessions added up to one row per session."""
    return parts.groupBy("user_id", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases")
    )


def merged_sessions(arrived: DataFrame, stored: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Rows to merge into the table after ``arrived`` sessions came in: every session
    of their users as it is now, and a row with 0 events for each ``stored`` one that
    another has swallowed."""
    touched = stored.join(arrived.select("user_id").distinct(), "user_id", "left_semi")
    parts = arrived.withColumn("was_at", F.lit(None).cast("timestamp")).unionByName(
        touched.withColumn("was_at", F.col("started_at"))
    )
    parts = parts.withColumnsRenamed({"started_at": "first", "ended_at": "last"})
    parts = with_session_start(
        parts.withColumn("slot", F.unix_micros("first")), ["user_id"], "slot", "first", "last", gap_seconds
    )
    swallowed = parts.where("was_at != started_at").select(
        "user_id",
        F.col("was_at").alias("started_at"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(0).cast("bigint").alias("events"),
        F.lit(0).cast("bigint").alias("purchases"),
    )
    return _summed(parts).unionByName(swallowed)


def read_sessions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The sessions in ``table``."""
    found = read_keyed(spark, table, SESSIONS, before)
    return found.where("events > 0") if found is not None else spark.createDataFrame([], SESSIONS)


def start_event_sessions(
    spark: SparkSession, landing: str, table: str, checkpoint: str, gap_seconds: int = SESSION_GAP,
    trigger: dict | None = None, file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the sessions of streamed ``events`` in ``table``.  A row repeated as a
    whole counts once however late it comes, so the query's state holds every row
    seen.  A repeated micro-batch starts from the sessions that it found the first
    time and writes the same rows again."""
    events = read_table_stream(spark, landing, "events", file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = sessions_of(batch, gap_seconds).persist()
        stored = read_sessions(batch.sparkSession, table, before=batch_id)
        merge_keyed(merged_sessions(arrived, stored, gap_seconds), table, ["user_id", "started_at"], seq=batch_id)
        arrived.unpersist()

    return _start(events.dropDuplicates(), checkpoint, "append", handle, trigger, "stream_event_sessions")


def stream_event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of ``events`` after the stream caught up."""
    table, checkpoint = _places(spark, "stream_event_sessions")
    landing, glob = _landing(root, "events")
    _run(start_event_sessions(spark, landing, table, checkpoint, file_glob=glob))
    return read_sessions(spark, table)
