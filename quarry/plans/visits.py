"""Visits, page flow and request rates of the clients in the access log.

A visitor is one address as written.  A visit ends when the visitor makes no request
for 30 minutes.  Requests shipped twice (rows equal in ``req_id``) count once, and
requests without an address are left out.  One proxy address sends a large share of
all requests, so every job here splits an address by time before ordering anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregate import count_by
from quarry.operators.sessions import MICROS, time_slot, with_session_start
from quarry.plans.access import unique_requests
from quarry.session import new_run_dir
from quarry.sinks.files import write_table
from quarry.sources.tables import read_table

VISIT_GAP = 30 * 60  # seconds
RATE_BLOCK = 10 * 60  # seconds of one address that one task orders

_VISITS = """
WITH requests AS (SELECT DISTINCT req_id, log_time, ip, host, path FROM access_log WHERE ip IS NOT NULL),
paused AS (
  SELECT *, log_time - lag(log_time) OVER (PARTITION BY ip ORDER BY log_time, req_id) AS pause FROM requests),
visits AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY ip ORDER BY log_time, req_id) AS visit
  FROM paused)
"""

# One row per visit (DuckDB dialect, over access_log).
VISITOR_SESSIONS_SQL = _VISITS + """
SELECT ip, min(log_time) AS started_at, max(log_time) AS ended_at, count(*) AS requests,
       count(DISTINCT host) AS hosts,
       arg_min(path, (log_time, req_id)) AS entry_path, arg_max(path, (log_time, req_id)) AS exit_path
FROM visits GROUP BY ip, visit
"""

# Steps from page to page, with null before the first and after the last.
VISIT_PAGE_FLOW_SQL = _VISITS + """,
pages AS (
  SELECT host || split_part(path, '?', 1) AS page, ip, visit, log_time, req_id FROM visits),
steps AS (
  SELECT lag(page) OVER w AS page, page AS next_page FROM pages
  WINDOW w AS (PARTITION BY ip, visit ORDER BY log_time, req_id)
  UNION ALL
  SELECT arg_max(page, (log_time, req_id)), NULL FROM pages GROUP BY ip, visit)
SELECT page, next_page, count(*) AS cnt FROM steps GROUP BY 1, 2
"""

# Most requests of each address within any 60 seconds.
CLIENT_PEAK_MINUTE_SQL = """
WITH requests AS (SELECT DISTINCT req_id, log_time, ip FROM access_log WHERE ip IS NOT NULL),
rates AS (
  SELECT ip, log_time, count(*) OVER (PARTITION BY ip ORDER BY log_time
           RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999' SECOND FOLLOWING) AS cnt
  FROM requests)
SELECT ip, count(*) AS requests, max(cnt) AS peak, arg_min(log_time, (-cnt, log_time)) AS peak_at
FROM rates GROUP BY ip
"""


def visits(log: DataFrame, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """One row per visit: ``ip``, ``started_at``, ``ended_at``, ``requests``,
    ``hosts`` (distinct ones), ``entry_path`` and ``exit_path``.  Late rows count
    where their time puts them; requests at the same time follow their ``req_id``."""
    requests = unique_requests(log.where("ip IS NOT NULL").select("req_id", "log_time", "ip", "host", "path"))
    request = F.struct("log_time", "req_id", "path")
    slots = (
        requests.groupBy("ip", time_slot(F.col("log_time"), gap_seconds).alias("slot"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.collect_set("host").alias("hosts"),
            F.min(request).alias("entry"),
            F.max(request).alias("exit"),
        )
        .withColumns({"first_at": F.col("entry.log_time"), "last_at": F.col("exit.log_time")})
    )
    return (
        with_session_start(slots, ["ip"], "slot", "first_at", "last_at", gap_seconds)
        .groupBy("ip", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("n").alias("requests"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("bigint").alias("hosts"),
            F.min("entry").getField("path").alias("entry_path"),
            F.max("exit").getField("path").alias("exit_path"),
        )
    )


def page_flow(log: DataFrame, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """How often visitors went from ``page`` to ``next_page`` (``cnt``).  A page is
    the host with the path up to its first ``?``.  ``page`` is null where a visit
    begins and ``next_page`` where it ends."""
    page = F.concat("host", F.substring_index("path", "?", 1))
    requests = unique_requests(log.where("ip IS NOT NULL").select("req_id", "log_time", "ip", page.alias("page")))
    requests = requests.withColumn("slot", time_slot(F.col("log_time"), gap_seconds))
    in_slot = Window.partitionBy("ip", "slot").orderBy("log_time", "req_id")
    ordered = requests.select(
        "ip", "slot", "log_time", "page",
        F.lead("page").over(in_slot).alias("next_page"),
        F.lag("page").over(in_slot).isNull().alias("first"),
    )
    inside = count_by(ordered.where("next_page IS NOT NULL"), ["page", "next_page"])
    # The ends of each slot are joined across slots: one row per address and slot.
    ends = ordered.where("first OR next_page IS NULL").groupBy("ip", "slot").agg(
        F.min("log_time").alias("first_at"),
        F.max("log_time").alias("last_at"),
        F.max(F.when(F.col("first"), F.col("page"))).alias("entry"),
        F.max(F.when(F.col("next_page").isNull(), F.col("page"))).alias("exit"),
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    joined = ends.select(
        "entry", "exit",
        (F.coalesce(pause, F.lit(gap_seconds * MICROS)) >= gap_seconds * MICROS).alias("begins"),
        F.lag("exit").over(in_order).alias("before"),
        F.lead("slot").over(in_order).isNull().alias("last"),
    )
    nowhere = F.lit(None).cast("string")
    steps = joined.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.when(~F.col("begins"), F.col("before")).alias("page"), F.col("entry").alias("next_page")),
                    F.when(F.col("begins"), F.struct(F.col("before").alias("page"), nowhere.alias("next_page"))),
                    F.when(F.col("last"), F.struct(F.col("exit").alias("page"), nowhere.alias("next_page"))),
                ),
                lambda s: s.page.isNotNull() | s.next_page.isNotNull(),
            )
        ).alias("s")
    )
    return (
        inside.unionByName(count_by(steps.select("s.*"), ["page", "next_page"]))
        .groupBy("page", "next_page")
        .agg(F.sum("cnt").alias("cnt"))
    )


def peak_rates(log: DataFrame, span_seconds: int = 60, block_seconds: int = RATE_BLOCK) -> DataFrame:
    """Per ``ip``: its ``requests``, the most of them within any ``span_seconds``
    (``peak``) and the earliest request that such a busiest span starts with
    (``peak_at``).  A span includes its start and excludes its end.

    An address is ordered in blocks of time.  Every request also counts in the block
    before its own while spans that began there reach it, so blocks need nothing of
    each other.  Within a block one running sum answers all spans: the requests before
    a span's end less those before its start.
    """
    span, block = span_seconds * MICROS, block_seconds * MICROS
    if block < span:
        raise ValueError("a block must be at least as long as the span")
    moments = (
        log.where("ip IS NOT NULL")
        .groupBy("ip", F.unix_micros("log_time").alias("at"))
        .agg(F.count_distinct("req_id").alias("n"))
        .withColumn("block", F.col("at") - F.pmod("at", F.lit(block)))
    )
    none = F.lit(0).cast("bigint")

    def mark(block: F.Column, at: F.Column, is_end: bool, n: F.Column, start: F.Column) -> F.Column:
        return F.struct(
            block.alias("block"), at.alias("at"), F.lit(not is_end).alias("counts"), n.alias("n"), start.alias("start")
        )

    at, own, n = F.col("at"), F.col("block"), F.col("n")
    marks = F.array(
        mark(own, at, False, n, at),
        mark(own, at + span, True, none, at),
        F.when(at - own < span, mark(own - block, at, False, n, F.lit(None).cast("bigint"))),
    )
    # A span's end comes before the requests of that moment.
    so_far = Window.partitionBy("ip", "block").orderBy("at", "counts").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        moments.select("ip", F.explode(marks).alias("m"))
        .where("m IS NOT NULL")
        .select("ip", "m.*")
        .withColumn("sum", F.sum("n").over(so_far))
        .where("start IS NOT NULL")
        .groupBy("ip", "block", "start")
        .agg(
            F.sum("n").alias("n"),
            (F.max(F.when(~F.col("counts"), F.col("sum"))) - F.max(F.when(F.col("counts"), F.col("sum") - n))).alias("cnt"),
        )
    )
    best = F.max(F.struct("cnt", (-F.col("start")).alias("before")))
    return spans.groupBy("ip").agg(F.sum("n").alias("requests"), best.alias("best")).select(
        "ip", "requests", F.col("best.cnt").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_at")
    )


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the access log, written to a table and read back."""
    out = new_run_dir(spark, "visitor_sessions")
    write_table(visits(read_table(spark, root, "access_log")), out)
    return spark.read.parquet(out)


def visit_page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Steps from page to page within the visits of the access log."""
    return page_flow(read_table(spark, root, "access_log"))


def client_peak_minute(spark: SparkSession, root: str) -> DataFrame:
    """Busiest minute of every client address."""
    return peak_rates(read_table(spark, root, "access_log"))
