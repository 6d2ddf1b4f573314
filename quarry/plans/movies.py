"""Film ratings: loads, per-film and per-genre statistics, cohorts, rankings.

Tables: ``movie_ratings`` (user_id, movie_id, rating, rated_at), ``movies``
(movie_id, title, genres) and ``movie_users`` (user_id, gender, age, ...).
A few films take a large share of all ratings, so every job aggregates the
ratings per film (partial aggregation absorbs the hot film on the map side)
before joining the much smaller catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregate import count_by, sum_count_mean
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.session import lasting_dir, new_run_dir
from quarry.sinks.files import write_table
from quarry.sinks.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS, read_table

NO_GENRES = "(no genres listed)"

_COHORT = "contains(gender, 'M') AND age BETWEEN 18 AND 24"

# Sum, count, whole-number and exact mean per film (DuckDB dialect).
MOVIE_RATING_STATS_SQL = """
SELECT movie_id, sum(rating) AS total, count(*) AS cnt, CAST(sum(rating) // count(*) AS BIGINT) AS avg_rating,
       sum(rating) / count(*) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

# Count, sum and exact mean per film, null ratings skipped.
STREAM_MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS cnt, sum(rating) AS total, sum(rating) / count(*) AS mean_rating
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

# Ten catalogued films with the highest whole-number mean rating.
MOVIE_TOP_AVG_SQL = """
SELECT movie_id, avg_rating, title
FROM (SELECT movie_id, CAST(floor(sum(rating) / count(*)) AS BIGINT) AS avg_rating
      FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id)
JOIN movies USING (movie_id)
ORDER BY avg_rating DESC, movie_id LIMIT 10
"""

# Best exact means among catalogued films with at least ten valid ratings.
MOVIE_TOP_AVG_MIN_VOTES_SQL = """
SELECT movie_id, title, cnt, mean_rating
FROM (SELECT movie_id, count(*) AS cnt, avg(rating) AS mean_rating
      FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id HAVING count(*) >= 10)
JOIN movies USING (movie_id)
ORDER BY mean_rating DESC, cnt DESC, movie_id LIMIT 10
"""

# Of films rated by the young-men cohort, the ten most rated by everyone.
MOVIE_TOP_SEEN_BY_COHORT_SQL = """
SELECT movie_id, gender, cnt
FROM (SELECT DISTINCT r.movie_id, u.gender FROM movie_ratings r JOIN movie_users u USING (user_id)
      WHERE r.rating IS NOT NULL AND contains(u.gender, 'M') AND u.age BETWEEN 18 AND 24)
JOIN (SELECT movie_id, count(*) AS cnt FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id)
USING (movie_id)
ORDER BY cnt DESC, movie_id, gender LIMIT 10
"""

# Ten catalogued films rated most often by women.
MOVIE_TOP_IN_COHORT_SQL = """
SELECT movie_id, title, cnt
FROM (SELECT r.movie_id, count(*) AS cnt FROM movie_ratings r JOIN movie_users u USING (user_id)
      WHERE r.rating IS NOT NULL AND u.gender = 'F' GROUP BY r.movie_id)
JOIN movies USING (movie_id)
ORDER BY cnt DESC, movie_id LIMIT 10
"""

# Ten catalogued films rated most often by the young-men cohort.
MOVIE_TOP_FOR_YOUNG_MEN_SQL = """
SELECT movie_id, title, cnt
FROM (SELECT r.movie_id, count(*) AS cnt FROM movie_ratings r JOIN movie_users u USING (user_id)
      WHERE r.rating IS NOT NULL AND contains(u.gender, 'M') AND u.age BETWEEN 18 AND 24
      GROUP BY r.movie_id)
JOIN movies USING (movie_id)
ORDER BY cnt DESC, movie_id LIMIT 10
"""

# Films rated at least once by the young-men cohort.
COHORT_MOVIES_SQL = """
SELECT DISTINCT r.movie_id FROM movie_ratings r JOIN movie_users u USING (user_id)
WHERE r.rating IS NOT NULL AND contains(u.gender, 'M') AND u.age BETWEEN 18 AND 24
"""

# Every rating with its film's title.
RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title
FROM movie_ratings r JOIN movies m USING (movie_id)
"""

# Count and exact mean of valid ratings per film and rater gender M or F.
MOVIE_AVG_BY_GENDER_SQL = """
SELECT r.movie_id, u.gender, count(*) AS cnt, avg(r.rating) AS mean_rating
FROM movie_ratings r JOIN movie_users u USING (user_id)
WHERE r.rating BETWEEN 1 AND 5 AND u.gender IN ('M', 'F')
GROUP BY 1, 2
"""

# Rows per film and star value.
RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS cnt FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
"""

# Current rating of each (user, film): latest time, then highest rating.
RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

# Distinct valid rating rows.
RATINGS_LOAD_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings WHERE rating BETWEEN 1 AND 5
"""

# Failing rows per data check.
RATINGS_VALIDATION_REPORT_SQL = """
SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS cnt FROM movie_ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM movie_ratings
UNION ALL SELECT 'unknown_user', count(*) FROM movie_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM movie_users u WHERE u.user_id = r.user_id)
UNION ALL SELECT 'unknown_movie', count(*) FROM movie_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM movie_ratings GROUP BY user_id, movie_id, rating, rated_at)
"""

_GENRES = """
WITH g AS (SELECT movie_id, unnest(CASE WHEN genres = '(no genres listed)' THEN []
                                        ELSE string_split(genres, '|') END) AS genre FROM movies),
v AS (SELECT movie_id, rating FROM movie_ratings WHERE rating BETWEEN 1 AND 5)
"""

# Count and exact mean of valid ratings per genre.
GENRE_STATS_SQL = _GENRES + """
SELECT genre, count(*) AS cnt, avg(rating) AS mean_rating FROM v JOIN g USING (movie_id) GROUP BY genre
"""

# Three most rated films of each genre.
GENRE_TOP_MOVIES_SQL = _GENRES + """
SELECT genre, CAST(rnk AS INTEGER) AS rnk, movie_id, cnt FROM (
  SELECT genre, movie_id, cnt, row_number() OVER (PARTITION BY genre ORDER BY cnt DESC, movie_id) AS rnk
  FROM (SELECT movie_id, count(*) AS cnt FROM v GROUP BY movie_id) JOIN g USING (movie_id))
WHERE rnk <= 3
"""

# Three most rated films within each ten-year age band of raters.
AGE_BAND_TOP_MOVIES_SQL = """
SELECT band, CAST(rnk AS INTEGER) AS rnk, movie_id, cnt FROM (
  SELECT band, movie_id, cnt, row_number() OVER (PARTITION BY band ORDER BY cnt DESC, movie_id) AS rnk
  FROM (SELECT CAST(u.age // 10 * 10 AS INTEGER) AS band, r.movie_id, count(*) AS cnt
        FROM movie_ratings r JOIN movie_users u USING (user_id)
        WHERE r.rating BETWEEN 1 AND 5 AND u.age BETWEEN 1 AND 120 GROUP BY 1, 2))
WHERE rnk <= 3
"""

# Valid ratings, exact mean and first and last rating time per rater.
USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS cnt, avg(rating) AS mean_rating, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""

# Catalogue titles split into name and year, genres into a list.
MOVIES_PARSED_SQL = """
SELECT movie_id,
       CASE WHEN regexp_matches(trim(title), '\\(([0-9]{4})\\)$')
            THEN regexp_extract(trim(title), '^(.*?) ?\\([0-9]{4}\\)$', 1) ELSE trim(title) END AS name,
       CAST(nullif(regexp_extract(trim(title), '\\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres
FROM movies
"""


def valid(ratings: DataFrame) -> DataFrame:
    """Ratings holding a star value from 1 to 5."""
    return ratings.where(F.col("rating").between(1, 5))


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings whose value is present, whatever it is."""
    return ratings.where(F.col("rating").isNotNull())


def young_men(users: DataFrame) -> DataFrame:
    """Users whose gender contains a capital ``M`` and aged 18 to 24."""
    return users.where(F.expr(_COHORT)).select("user_id", "gender")


def genre_list(genres: Column) -> Column:
    """The ``|``-separated genres of a film; none for the no-genre marker."""
    return F.when(genres == F.lit(NO_GENRES), F.array().cast("array<string>")).otherwise(
        F.split(genres, r"\|", -1)
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Sum, count, whole-number mean and exact mean of present ratings per film."""
    return sum_count_mean(rated(ratings), ["movie_id"], "rating").select(
        "movie_id", "total", "cnt", "avg_rating", "mean_rating"
    )


def top_by_whole_mean(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogued films with the highest whole-number mean rating, ties by id."""
    stats = rating_stats(ratings).join(movies.select("movie_id", "title"), "movie_id")
    return top_k(stats, k, [F.desc("avg_rating"), F.asc("movie_id")]).select(
        "movie_id", "avg_rating", "title"
    )


def top_by_mean_with_votes(ratings: DataFrame, movies: DataFrame, min_votes: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` catalogued films with the best exact mean among films with ``min_votes`` valid ratings."""
    stats = (
        valid(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("mean_rating"))
        .where(F.col("cnt") >= min_votes)
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    return top_k(stats, k, [F.desc("mean_rating"), F.desc("cnt"), F.asc("movie_id")]).select(
        "movie_id", "title", "cnt", "mean_rating"
    )


def cohort_candidates(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Films rated by the young-men cohort, ranked by ratings from everyone.

    One pass over the ratings: each rating is tagged with its rater's gender
    spelling when the rater is in the cohort, and a single per-film
    aggregate yields both the count from everyone and the set of cohort
    spellings (a handful of values at most).
    """
    tagged = rated(ratings).select("user_id", "movie_id").join(
        young_men(users).withColumnRenamed("gender", "_cohort_gender"), "user_id", "left"
    )
    per_film = tagged.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.collect_set("_cohort_gender").alias("_genders")
    )
    candidates = per_film.select("movie_id", F.explode("_genders").alias("gender"), "cnt")
    return top_k(candidates, k, [F.desc("cnt"), F.asc("movie_id"), F.asc("gender")]).select(
        "movie_id", "gender", "cnt"
    )


def top_rated_by(ratings: DataFrame, cohort: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogued films with most ratings from ``cohort`` users."""
    counts = count_by(
        rated(ratings).select("user_id", "movie_id").join(cohort.select("user_id"), "user_id", "left_semi"),
        ["movie_id"],
    )
    titled = counts.join(movies.select("movie_id", "title"), "movie_id")
    return top_k(titled, k, [F.desc("cnt"), F.asc("movie_id")]).select("movie_id", "title", "cnt")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating per film: valid rows only, latest
    ``rated_at`` wins, then the higher rating; a null time is the earliest.

    Time and rating share one number, microseconds above the three bits of the
    rating, whose maximum is a hash aggregate; a maximum of structs would sort.
    """
    no_time = F.lit(-(1 << 59))  # before every timestamp, also after the shift
    moment = F.coalesce(F.unix_micros("rated_at"), no_time)
    newest = (
        valid(ratings)
        .select("user_id", "movie_id", F.shiftleft(moment, 3).bitwiseOR(F.col("rating").cast("long")).alias("newest"))
        .groupBy("user_id", "movie_id")
        .agg(F.max("newest").alias("newest"))
    )
    moment = F.shiftright("newest", 3)
    return newest.select(
        "user_id",
        "movie_id",
        F.col("newest").bitwiseAND(F.lit(7)).cast("int").alias("rating"),
        F.when(moment != no_time, F.timestamp_micros(moment)).alias("rated_at"),
    )


def validation_report(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows failing each check; all five checks are always listed.

    Identical rows are grouped first (partial aggregation keeps repeats on
    the map side), so one pass over the ratings feeds every check: repeats
    come from the group sizes and the other checks count each group's rows.
    """
    groups = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("_n"))
    known_users = users.select("user_id", F.lit(True).alias("_user"))
    known_movies = movies.select("movie_id", F.lit(True).alias("_movie"))
    marked = groups.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    r, n = F.col("rating"), F.col("_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    flags = marked.agg(
        rows_where(r.isNull()).alias("null_rating"),
        rows_where(r.isNotNull() & ~r.between(1, 5)).alias("out_of_range"),
        rows_where(F.col("_user").isNull()).alias("unknown_user"),
        rows_where(F.col("_movie").isNull()).alias("unknown_movie"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("repeated_row"),
    )
    checks = ["null_rating", "out_of_range", "unknown_user", "unknown_movie", "repeated_row"]
    return flags.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("cnt")) for c in checks])).alias("_c")
    ).select("_c.check", "_c.cnt")


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (genre, film): valid rating count and sum.  Ratings are summed per
    film before the catalogue join, so only one row per film is exploded."""
    per_film = valid(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("rating").cast("bigint").alias("total")
    )
    return per_film.join(movies.select("movie_id", "genres"), "movie_id").select(
        F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("genre"), "movie_id", "cnt", "total"
    )


def histogram_quantiles(hist: DataFrame, group: str, value: str, weight: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` per ``group`` from a histogram of counts.

    For each requested fraction q the result is the smallest value whose
    cumulative count reaches ``q * cnt``, so its rank range covers the exact
    rank.  Each group's histogram has one row per distinct value, which for
    star ratings is at most five rows however many ratings there are.
    """
    window = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = hist.withColumn("_cum", F.sum(weight).over(window)).withColumn(
        "_cnt", F.sum(weight).over(Window.partitionBy(group))
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_cnt"), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative.groupBy(group).agg(F.first("_cnt").cast("bigint").alias("cnt"), *picks)


def genre_rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count, median and 90th percentile of valid ratings per genre."""
    per_film = count_by(valid(ratings), ["movie_id", "rating"])
    per_genre = (
        per_film.join(movies.select("movie_id", "genres"), "movie_id")
        .select(F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("genre"), "rating", "cnt")
        .groupBy("genre", "rating")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return histogram_quantiles(per_genre, "genre", "rating", "cnt", {"p50": 0.5, "p90": 0.9})


def parse_titles(movies: DataFrame) -> DataFrame:
    """Name, release year and genre list of each catalogued film."""
    title = F.trim(F.col("title"))
    suffix = r"^(.*?) ?\(([0-9]{4})\)\z"
    has_year = title.rlike(r"\([0-9]{4}\)\z")
    return movies.select(
        "movie_id",
        F.when(has_year, F.regexp_extract(title, suffix, 1)).otherwise(title).alias("name"),
        F.when(has_year, F.regexp_extract(title, suffix, 2).cast("int")).alias("year"),
        genre_list(F.col("genres")).alias("genres"),
    )


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sum, count and means of the ratings of every rated film."""
    return rating_stats(read_table(spark, root, "movie_ratings"))


def movie_top_avg(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogued films with the highest whole-number mean rating."""
    return top_by_whole_mean(*_tables(spark, root, "movie_ratings", "movies"))


def movie_top_avg_min_votes(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogued films with the best exact mean among films with ten or more valid ratings."""
    return top_by_mean_with_votes(*_tables(spark, root, "movie_ratings", "movies"))


def movie_top_seen_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Of the films young men rated, the ten with most ratings from everyone."""
    return cohort_candidates(*_tables(spark, root, "movie_ratings", "movie_users"))


def movie_top_in_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogued films rated most often by women."""
    ratings, users, movies = _tables(spark, root, "movie_ratings", "movie_users", "movies")
    return top_rated_by(ratings, users.where(F.col("gender") == "F"), movies)


def movie_top_for_young_men(spark: SparkSession, root: str) -> DataFrame:
    """Ten catalogued films rated most often by men aged 18 to 24."""
    ratings, users, movies = _tables(spark, root, "movie_ratings", "movie_users", "movies")
    return top_rated_by(ratings, young_men(users), movies)


def cohort_movies(spark: SparkSession, root: str) -> DataFrame:
    """Films rated at least once by a young man."""
    ratings, users = _tables(spark, root, "movie_ratings", "movie_users")
    return rated(ratings).join(young_men(users), "user_id", "left_semi").select("movie_id").distinct()


def ratings_with_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every rating of a catalogued film with the film's title."""
    ratings, movies = _tables(spark, root, "movie_ratings", "movies")
    return ratings.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


def movie_avg_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Count and exact mean of valid ratings per film and rater gender M or F."""
    ratings, users = _tables(spark, root, "movie_ratings", "movie_users")
    raters = users.where(F.col("gender").isin("M", "F")).select("user_id", "gender")
    return (
        valid(ratings)
        .join(raters, "user_id")
        .groupBy("movie_id", "gender")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("mean_rating"))
    )


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per film and star value, out-of-range values included."""
    return count_by(rated(read_table(spark, root, "movie_ratings")), ["movie_id", "rating"])


def ratings_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings, upserted into a table keyed by (user_id, movie_id)
    where a newer ``rated_at`` wins; merging the same ratings again changes
    nothing.  Returns the table."""
    return upsert_current_ratings(read_table(spark, root, "movie_ratings"), lasting_dir(spark, "ratings_latest"))


def upsert_current_ratings(ratings: DataFrame, table: str) -> DataFrame:
    """Merge the current ratings of ``ratings`` into the keyed table at
    ``table`` and return the table's content."""
    merge_keyed(current_ratings(ratings), table, ["user_id", "movie_id"], newer=["rated_at", "rating"])
    return read_keyed(ratings.sparkSession, table, SCHEMAS["movie_ratings"])


def ratings_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid ratings to a table, the rest to a quarantine folder."""
    out = new_run_dir(spark, "ratings_load")
    return load_ratings(read_table(spark, root, "movie_ratings"), f"{out}/ratings", f"{out}/quarantine")


def load_ratings(ratings: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write each distinct valid rating once to ``table`` and every rating
    with a null or out-of-range value, with a reason, to ``quarantine``.
    Returns the stored valid ratings."""
    write_table(valid(ratings).distinct(), table)
    reason = F.when(F.col("rating").isNull(), F.lit("null rating")).otherwise(F.lit("rating out of range"))
    write_table(
        ratings.where(~F.coalesce(F.col("rating").between(1, 5), F.lit(False))).withColumn("reason", reason),
        quarantine,
    )
    return ratings.sparkSession.read.schema(SCHEMAS["movie_ratings"]).parquet(table)


def ratings_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows failing each of five data checks."""
    return validation_report(*_tables(spark, root, "movie_ratings", "movie_users", "movies"))


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and exact mean of valid ratings per genre."""
    per_genre = genre_ratings(*_tables(spark, root, "movie_ratings", "movies"))
    return per_genre.groupBy("genre").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), (F.sum("total") / F.sum("cnt")).alias("mean_rating")
    )


def genre_top_movies(spark: SparkSession, root: str) -> DataFrame:
    """The three most rated films of each genre."""
    per_genre = genre_ratings(*_tables(spark, root, "movie_ratings", "movies"))
    return top_k_per_group(per_genre, ["genre"], [F.desc("cnt"), F.asc("movie_id")], 3).select(
        "genre", "rnk", "movie_id", "cnt"
    )


def age_band_top_movies(spark: SparkSession, root: str) -> DataFrame:
    """The three most rated films within each ten-year age band of raters."""
    ratings, users = _tables(spark, root, "movie_ratings", "movie_users")
    bands = users.where(F.col("age").between(1, 120)).select(
        "user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("band")
    )
    counts = count_by(valid(ratings).join(bands, "user_id"), ["band", "movie_id"])
    return top_k_per_group(counts, ["band"], [F.desc("cnt"), F.asc("movie_id")], 3).select(
        "band", "rnk", "movie_id", "cnt"
    )


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per rater: valid ratings, their mean, first and last rating time."""
    return (
        valid(read_table(spark, root, "movie_ratings"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg("rating").alias("mean_rating"),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )


def approx_rating_quantiles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Count, median and 90th percentile of valid ratings per genre."""
    return genre_rating_quantiles(*_tables(spark, root, "movie_ratings", "movies"))


def movies_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue titles split into name and year, genres into a list."""
    return parse_titles(read_table(spark, root, "movies"))
