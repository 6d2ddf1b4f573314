"""Course page visits (``visited_at``, ``url``): counts and rankings of
(subject, teacher) pages.

Every job first splits the URL (see ``quarry.functions.urls``) and skips URLs
that cannot be split.  Rankings run on the per-page counts, which are far
smaller than the visit log, and break ties on the page's own text so results
never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import utc_day, utc_hour
from quarry.functions.urls import course_subject, course_teacher, has_scheme, is_course_url
from quarry.operators.aggregate import count_by
from quarry.operators.ranking import (
    nest_ranked,
    top_distinct_scores_per_group,
    top_k,
    top_k_per_group,
)
from quarry.session import new_run_dir
from quarry.sinks.files import read_written, write_table
from quarry.sources.tables import read_table

_PAGE_COUNTS = """
WITH parsed AS (
  SELECT url, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
  FROM course_visits WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')),
pages AS (
  SELECT split_part(host, '.', 1) AS subject, regexp_extract(url, '[^/]*$') AS teacher
  FROM parsed WHERE contains(host, '.'))
"""

# Visits per (subject, teacher) page (DuckDB dialect, over course_visits).
TEACHER_COUNTS_SQL = _PAGE_COUNTS + """
SELECT subject, teacher, count(*) AS cnt FROM pages GROUP BY 1, 2
"""

# The three most visited pages overall.
TEACHER_TOP_GLOBAL_SQL = TEACHER_COUNTS_SQL.replace(
    "GROUP BY 1, 2", "GROUP BY 1, 2 ORDER BY cnt DESC, subject, teacher LIMIT 3"
)

# The two most visited teachers of each subject, ties taking separate places.
TEACHER_TOP_PER_SUBJECT_SQL = _PAGE_COUNTS + """
SELECT subject, teacher, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT subject, teacher, count(*) AS cnt,
         row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, teacher) AS rnk
  FROM pages GROUP BY 1, 2) WHERE rnk <= 2
"""

# The two largest distinct counts of each subject, each with its smallest teacher.
TEACHER_TOP_DISTINCT_COUNTS_SQL = _PAGE_COUNTS + """
SELECT subject, teacher, cnt, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT subject, min(teacher) AS teacher, cnt,
         row_number() OVER (PARTITION BY subject ORDER BY cnt DESC) AS rnk
  FROM (SELECT subject, teacher, count(*) AS cnt FROM pages GROUP BY 1, 2)
  GROUP BY subject, cnt) WHERE rnk <= 2
"""

# Visits and distinct teachers per subject.
SUBJECT_COUNTS_SQL = _PAGE_COUNTS + """
SELECT subject, count(*) AS cnt, count(DISTINCT teacher) AS teachers FROM pages GROUP BY 1
"""

# Visits per subject and hour without gaps, beside the mean of the 24 hours before.
SUBJECT_HOURLY_TREND_SQL = """
WITH parsed AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', visited_at))) AS hour,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
  FROM course_visits WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')),
counts AS (
  SELECT split_part(host, '.', 1) AS subject, hour, count(*) AS cnt FROM parsed WHERE contains(host, '.') GROUP BY 1, 2),
hours AS (
  SELECT subject, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counts GROUP BY 1)
SELECT subject, hour, coalesce(cnt, 0) AS cnt,
       avg(coalesce(cnt, 0)) OVER (PARTITION BY subject ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_before
FROM hours LEFT JOIN counts USING (subject, hour)
"""

# Each page's share of its subject's visits.
TEACHER_SHARE_IN_SUBJECT_SQL = _PAGE_COUNTS + """
SELECT subject, teacher, cnt, cnt / sum(cnt) OVER (PARTITION BY subject) AS share
FROM (SELECT subject, teacher, count(*) AS cnt FROM pages GROUP BY 1, 2)
"""

# The most visited teacher of each subject on each UTC day.
TEACHER_DAILY_TOP_SQL = """
WITH parsed AS (
  SELECT visited_at, url,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
  FROM course_visits WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://')),
pages AS (
  SELECT CAST(timezone('UTC', visited_at) AS DATE) AS day, split_part(host, '.', 1) AS subject,
         regexp_extract(url, '[^/]*$') AS teacher
  FROM parsed WHERE contains(host, '.'))
SELECT day, subject, teacher, cnt FROM (
  SELECT day, subject, teacher, count(*) AS cnt,
         row_number() OVER (PARTITION BY day, subject ORDER BY count(*) DESC, teacher) AS rn
  FROM pages GROUP BY 1, 2, 3) WHERE rn = 1
"""

# Valid visits with their subject and teacher.
COURSE_VISITS_LOAD_SQL = """
WITH parsed AS (
  SELECT visited_at, url,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host
  FROM course_visits WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://'))
SELECT visited_at, url, split_part(host, '.', 1) AS subject, regexp_extract(url, '[^/]*$') AS teacher
FROM parsed WHERE contains(host, '.')
"""

_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("teacher", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("subject", T.StringType()),
    ]
)


def split_visits(visits: DataFrame) -> DataFrame:
    """Valid visits with ``subject`` and ``teacher`` added."""
    url = F.col("url")
    return (
        visits.where(is_course_url(url))
        .select("visited_at", "url", course_subject(url).alias("subject"), course_teacher(url).alias("teacher"))
    )


def rejected_visits(visits: DataFrame) -> DataFrame:
    """Visits whose URL cannot be split, with the reason."""
    url = F.col("url")
    reason = (
        F.when(url.isNull() | (url == ""), F.lit("empty url"))
        .when(~has_scheme(url), F.lit("no scheme"))
        .otherwise(F.lit("host without a dot"))
    )
    return visits.where(~is_course_url(url)).withColumn("reason", reason)


def page_counts(visits: DataFrame) -> DataFrame:
    """Valid visits per (subject, teacher)."""
    return count_by(split_visits(visits), ["subject", "teacher"])


def _ranked(visits: DataFrame) -> DataFrame:
    return top_k_per_group(page_counts(visits), ["subject"], [F.desc("cnt"), F.asc("teacher")], 2)


def course_visits_load(spark: SparkSession, root: str) -> DataFrame:
    """Split every visit's URL; valid visits go to a table and the rest, with
    a reason, to a quarantine folder.  Returns the stored valid visits."""
    out = new_run_dir(spark, "course_visits_load")
    return load_visits(read_table(spark, root, "course_visits"), f"{out}/visits", f"{out}/quarantine")


def load_visits(visits: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write split visits to ``table`` and unsplittable ones, with a reason,
    to ``quarantine``.  Returns the stored visits."""
    write_table(split_visits(visits), table)
    write_table(rejected_visits(visits), quarantine)
    return visits.sparkSession.read.parquet(table)


def teacher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid visits of every (subject, teacher) page."""
    return page_counts(read_table(spark, root, "course_visits"))


def teacher_top_global(spark: SparkSession, root: str) -> DataFrame:
    """The three most visited pages, ties by subject then teacher."""
    counts = page_counts(read_table(spark, root, "course_visits"))
    return top_k(counts, 3, [F.desc("cnt"), F.asc("subject"), F.asc("teacher")])


def teacher_top_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """The two most visited teachers of each subject; tied teachers take separate places."""
    return _ranked(read_table(spark, root, "course_visits")).select("subject", "teacher", "cnt", "rnk")


def teacher_top_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, the two largest distinct visit counts, each with its smallest teacher."""
    counts = page_counts(read_table(spark, root, "course_visits"))
    return top_distinct_scores_per_group(counts, ["subject"], "cnt", "teacher", 2).select(
        "subject", "teacher", "cnt", "rnk"
    )


def teacher_top_nested(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, its two top teachers as one ordered list of
    (rnk, teacher, cnt)."""
    ranked = _ranked(read_table(spark, root, "course_visits"))
    return nest_ranked(ranked, ["subject"], "rnk", ["teacher", "cnt"], "top")


def teacher_counts_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Per-page counts stored with one subfolder per subject.

    The counts are rebalanced on the subject first: a small subject is one file,
    a large one is split over several tasks and files.  Returns the stored counts.
    """
    counts = page_counts(read_table(spark, root, "course_visits"))
    out = new_run_dir(spark, "teacher_counts_partitioned")
    write_table(counts.hint("rebalance", "subject"), out, partition_by=["subject"])
    stored = read_written(spark, out, _COUNT_SCHEMA)
    # An empty subject is stored under Hive's default partition name and
    # reads back as null.
    return stored.select(F.coalesce("subject", F.lit("")).alias("subject"), "teacher", "cnt")


def subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct teachers per subject, from the per-page counts."""
    counts = page_counts(read_table(spark, root, "course_visits"))
    return counts.groupBy("subject").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("teachers")
    )


def teacher_share_in_subject(spark: SparkSession, root: str) -> DataFrame:
    """Each page's share of its subject's valid visits."""
    counts = page_counts(read_table(spark, root, "course_visits"))
    totals = counts.groupBy("subject").agg(F.sum("cnt").alias("_total"))
    return counts.join(totals, "subject").select(
        "subject", "teacher", "cnt", (F.col("cnt") / F.col("_total")).alias("share")
    )


def teacher_daily_top(spark: SparkSession, root: str) -> DataFrame:
    """The most visited teacher of each subject on each UTC day."""
    visits = split_visits(read_table(spark, root, "course_visits"))
    daily = count_by(visits.withColumn("day", utc_day(F.col("visited_at"))), ["day", "subject", "teacher"])
    return top_k_per_group(daily, ["day", "subject"], [F.desc("cnt"), F.asc("teacher")], 1).select(
        "day", "subject", "teacher", "cnt"
    )


def hourly_trend(visits: DataFrame, hours: int = 24) -> DataFrame:
    """Visits of each ``subject`` per UTC ``hour`` from its first to its last, with 0
    for silent hours, beside ``mean_before``, the mean of up to ``hours`` hours before
    (null in the first).  Visits are counted first; all else works on one row per
    subject and hour."""
    per_hour = split_visits(visits).groupBy("subject", utc_hour(F.col("visited_at")).alias("hour"))
    counts = per_hour.agg(F.count(F.lit(1)).alias("cnt"))
    series = counts.groupBy("subject").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every_hour = series.select("subject", F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour"))
    before = Window.partitionBy("subject").orderBy("hour").rowsBetween(-hours, -1)
    return (
        every_hour.join(counts, ["subject", "hour"], "left")
        .fillna(0, ["cnt"])
        .withColumn("mean_before", F.avg("cnt").over(before))
    )


def subject_hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly visits per subject beside the mean of the day before."""
    return hourly_trend(read_table(spark, root, "course_visits"))
