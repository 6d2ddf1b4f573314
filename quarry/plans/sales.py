"""Events that lead to purchases, and sales by region, nation and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.operators.asof import latest_before
from quarry.sources.tables import read_table

BLOCK_DAYS = 1  # time of one user's events that one task orders

# Each purchase with the user's latest earlier click (DuckDB dialect, over events).
EVENT_ASOF_JOIN_SQL = """
WITH e AS (SELECT DISTINCT * FROM events),
c AS (SELECT user_id, ts, max(event_id) AS event_id FROM e WHERE event_type = 'click' GROUP BY 1, 2)
SELECT p.event_id, p.user_id, p.ts, p.value, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM e WHERE event_type = 'purchase') p ASOF LEFT JOIN c ON p.user_id = c.user_id AND p.ts > c.ts
"""

# Lines and revenue per region, nation and year with subtotals.
SALES_ROLLUP_SQL = """
SELECT CAST(3 - grouping(r_name) - grouping(n_name) - grouping(y) AS INTEGER) AS level,
       r_name AS region, n_name AS nation, CAST(y AS INTEGER) AS year, count(*) AS lines,
       coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS revenue
FROM (SELECT *, year(o_orderdate) AS y FROM lineitem
      LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
      LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
GROUP BY ROLLUP (r_name, n_name, y)
"""


def credited_purchases(events: DataFrame) -> DataFrame:
    """Every purchase with the user's latest click strictly before it, ``click_id``
    and ``click_ts``, or null where there is none.  Rows repeated as a whole count
    once."""
    purchases = events.where("event_type = 'purchase'").distinct().select("event_id", "user_id", "ts", "value")
    clicks = events.where("event_type = 'click'").select("user_id", "ts", F.col("event_id").alias("click_id"))
    return latest_before(purchases, clicks, "user_id", "ts", ["click_id"], "click_ts", BLOCK_DAYS * 86_400).select(
        "event_id", "user_id", "ts", "value", "click_id", "click_ts"
    )


def sales_by_place_and_year(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Lines and revenue per region, nation and year (``level`` 3), region and nation
    (2), region (1) and in all (0).  Lines whose order, customer, nation or region is
    unknown count under null, which ``level`` tells from the subtotals.

    Lines are summed per order and orders per customer and year before each join, so
    every join moves less than the one before and keys shared by very many rows,
    missing ones above all, are combined first.
    """
    sums = [F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")]
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.expr("l_extendedprice * (1 - l_discount)")).alias("revenue")
    )
    per_customer = (
        per_order.join(orders, "o_orderkey", "left")
        .groupBy(F.col("o_custkey").alias("c_custkey"), F.year(utc_day(F.col("o_orderdate"))).alias("year"))
        .agg(*sums)
    )
    per_nation = (
        per_customer.join(customers, "c_custkey", "left")
        .groupBy(F.col("c_nationkey").alias("n_nationkey"), "year")
        .agg(*sums)
    )
    named = per_nation.join(nations, "n_nationkey", "left").join(
        regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    ).select(F.col("r_name").alias("region"), F.col("n_name").alias("nation"), "year", "lines", "revenue")
    return (
        named.rollup("region", "nation", "year")
        .agg(
            (F.lit(3) - F.grouping("region") - F.grouping("nation") - F.grouping("year")).cast("int").alias("level"),
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
        .select("level", "region", "nation", "year", "lines", "revenue")
    )


def event_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to the user's last click before them."""
    return credited_purchases(read_table(spark, root, "events"))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales report with subtotals and a grand total."""
    tables = (read_table(spark, root, name) for name in ("lineitem", "orders", "customer", "nation", "region"))
    return sales_by_place_and_year(*tables)
