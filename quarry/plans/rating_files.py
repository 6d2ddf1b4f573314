"""Loading ratings from raw lines, ``USER::FILM::STARS::SECONDS``.

Rating files are written by several programs and hold broken lines.  A line is kept
when film and stars can be read from it, whatever else it has or lacks; every other
line goes to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sinks.files import write_table
from quarry.sources.tables import read_table

SEPARATOR = "::"
_WHOLE = r"^[0-9]+\z"

# Readable lines as typed columns (DuckDB dialect, over rating_lines).
RATING_LINES_LOAD_SQL = """
WITH f AS (SELECT line_no, string_split(value, '::') AS f FROM rating_lines)
SELECT line_no, TRY_CAST(nullif(f[1], '') AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(f[3] AS INTEGER) AS rating, to_timestamp(TRY_CAST(nullif(f[4], '') AS BIGINT)) AS rated_at
FROM f
WHERE regexp_full_match(f[1], '[0-9]*') AND regexp_full_match(f[2], '[0-9]+')
  AND regexp_full_match(f[3], '[1-5]') AND regexp_full_match(coalesce(f[4], ''), '[0-9]*')
"""


def _reason(line: Column, user: Column, film: Column, stars: Column, seconds: Column) -> Column:
    """Why a line cannot be read; null for lines that can."""
    return (
        F.when(F.trim(line) == "", "blank line")
        .when(stars.isNull(), "too few fields")
        .when((user != "") & user.try_cast("bigint").isNull() | ~user.rlike(r"^[0-9]*\z"), "user is no number")
        .when(~film.rlike(_WHOLE) | film.try_cast("bigint").isNull(), "film is no number")
        .when(stars == "", "no stars")
        .when(~stars.rlike(_WHOLE), "stars are no whole number")
        .when(~stars.rlike(r"^[1-5]\z"), "stars out of range")
        .when((seconds != "") & (~seconds.rlike(_WHOLE) | seconds.try_cast("bigint").isNull()), "time is no number")
    )


def read_rating_lines(lines: DataFrame) -> DataFrame:
    """``line_no``, ``value`` and what its fields say: ``user_id``, ``movie_id``,
    ``rating``, ``rated_at`` and ``reason``, which is null for readable lines.

    An empty user and a missing or empty time are null, numbers may have leading
    zeros, and fields after the time are ignored."""
    parts = F.split("value", SEPARATOR, -1)
    fields = lines.select("line_no", "value", *[F.get(parts, F.lit(i)).alias(f"f{i}") for i in range(4)])
    user, film, stars, seconds = (F.col(f"f{i}") for i in range(4))
    return fields.select(
        "line_no",
        "value",
        user.try_cast("bigint").alias("user_id"),
        film.try_cast("bigint").alias("movie_id"),
        stars.try_cast("int").alias("rating"),
        F.timestamp_seconds(seconds.try_cast("bigint")).alias("rated_at"),
        _reason(F.col("value"), user, film, stars, seconds).alias("reason"),
    )


def load_rating_lines(lines: DataFrame, table: str, quarantine: str) -> None:
    """Write readable lines to ``table`` and the others, with their reason, to
    ``quarantine``.  A line that occurs under two numbers is kept under both."""
    fields = read_rating_lines(lines)
    write_table(fields.where("reason IS NULL").drop("value", "reason"), table)
    write_table(fields.where("reason IS NOT NULL").select("line_no", "value", "reason"), quarantine)


def rating_lines_load(spark: SparkSession, root: str) -> DataFrame:
    """Ratings read from the raw lines of ``rating_lines``."""
    out = new_run_dir(spark, "rating_lines_load")
    load_rating_lines(read_table(spark, root, "rating_lines"), f"{out}/ratings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")
