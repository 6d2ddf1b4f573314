"""How ratings and raters change over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregate import count_by
from quarry.plans.movies import valid
from quarry.session import new_run_dir
from quarry.sinks.files import write_table
from quarry.sources.tables import read_table

# Periods in which a user's rating of a film stayed the same (DuckDB dialect).
RATINGS_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 GROUP BY ALL),
c AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS before FROM r)
SELECT user_id, movie_id, rating, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS valid_to
FROM c WHERE before IS DISTINCT FROM rating
"""

# Raters active in each month since their first one, per starting month.
RATER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month FROM movie_ratings),
u AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM a),
c AS (SELECT cohort, count(DISTINCT user_id) AS users FROM u GROUP BY 1),
m AS (SELECT cohort, users, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1)) AS k FROM c)
SELECT m.cohort, CAST(k AS INTEGER) AS months_after, users, count(u.user_id) AS active, count(u.user_id) / users AS share
FROM m LEFT JOIN u ON u.cohort = m.cohort AND date_diff('month', u.cohort, u.month) = k
GROUP BY 1, 2, 3
"""


def rating_periods(ratings: DataFrame) -> DataFrame:
    """One row per period in which a user's rating of a film stayed the same:
    ``user_id``, ``movie_id``, ``rating``, ``valid_from`` (included) and ``valid_to``
    (excluded; null while it holds).  Of several ratings at one time the highest
    counts; rating the same again changes nothing."""
    moments = valid(ratings).groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating"))
    in_order = Window.partitionBy("user_id", "movie_id").orderBy("rated_at")
    changes = moments.withColumn("before", F.lag("rating").over(in_order)).where(
        ~F.col("before").eqNullSafe(F.col("rating"))
    )
    return changes.select(
        "user_id", "movie_id", "rating",
        F.col("rated_at").alias("valid_from"),
        F.lead("rated_at").over(in_order).alias("valid_to"),
    )


def ratings_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Everyone's ratings as they stood at ``moment``."""
    at = F.lit(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("user_id", "movie_id", "rating")


def retention(ratings: DataFrame) -> DataFrame:
    """Per starting month (``cohort``, its first day) and month since (``months_after``):
    the cohort's ``users``, how many were ``active`` and their ``share``.  Months are
    in UTC and run to the latest month of the table, also where nobody was active."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86_400).cast("int"))
    month = F.year(day) * 12 + F.month(day) - 1
    active = ratings.select("user_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    counts = count_by(active.withColumn("start", first), ["start", "month"], "active")
    # From here on there is one row per pair of months.
    latest = counts.agg(F.max("month").alias("latest"))
    cohorts = counts.where("month = start").select("start", F.col("active").alias("users"))
    grid = cohorts.crossJoin(F.broadcast(latest)).select(
        "start", "users", F.explode(F.sequence("start", "latest")).alias("month")
    )
    filled = grid.join(counts, ["start", "month"], "left")
    present = F.coalesce("active", F.lit(0).cast("bigint"))
    return filled.select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), F.col("start") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("start")).alias("months_after"),
        "users",
        present.alias("active"),
        (present / F.col("users")).alias("share"),
    )


def ratings_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of changed ratings, written to a table and read back."""
    out = new_run_dir(spark, "ratings_history")
    write_table(rating_periods(read_table(spark, root, "movie_ratings")), out)
    return spark.read.parquet(out)


def rater_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many raters come back in the months after their first rating."""
    return retention(read_table(spark, root, "movie_ratings"))
