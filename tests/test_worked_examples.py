"""Small hand-made tables with hand-derived answers, covering ties, misses,
odd spellings and repeated rows."""

from datetime import datetime

from pyspark.sql import functions as F

from quarry.plans import access, courses, movies, staff, words
from tests.conftest import rows

T0 = datetime(2026, 2, 1, 12, 0, 0)


def lines_table(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, value string")


def test_word_count_keeps_empty_tokens_and_case(spark):
    lines = lines_table(spark, ["a b a", "a  b  ", "", "  ", " A,", "b\tc"])
    assert rows(words.word_counts(lines)) == [("", 3), ("a", 3), ("b", 2), ("A,", 1), ("b\tc", 1)]


def test_tokens_positions_and_line_stats(spark):
    lines = lines_table(spark, [" x  y", "", "   ", " x  y"])
    assert sorted(rows(words.tokens(lines))) == [
        (1, 1, ""), (1, 2, "x"), (1, 3, ""), (1, 4, "y"), (2, 1, ""), (4, 1, ""), (4, 2, "x"), (4, 3, ""), (4, 4, "y"),
    ]
    assert sorted(rows(words.line_stats(lines))) == [("", 1, 2, 1), ("   ", 1, 3, 0), (" x  y", 2, 1, 4)]


def test_folded_counts_and_bigrams(spark):
    lines = lines_table(spark, ["The cat, the  CAT!", "... cat", "x"])
    assert sorted(rows(words.folded_word_counts(lines))) == [("cat", 3), ("the", 2), ("x", 1)]
    assert sorted(rows(words.bigram_counts(lines))) == [
        ("...", "cat", 1), ("The", "cat,", 1), ("cat,", "the", 1), ("the", "CAT!", 1),
    ]


def visits_table(spark, urls):
    return spark.createDataFrame([(T0, u) for u in urls], "visited_at timestamp, url string")


# Course URLs made up for the test.
URLS = [
    "http://big_data.example.com/zhang", "http://big_data.example.com/zhang",
    "http://big_data.example.com/wang", "http://big_data.example.com/wang",
    "http://big_data.example.com/li",
    "http://java.example.com/li", "https://java.example.com:8443/li", "http://java.example.org/a/li",
    "http://php.example.com/wu/", "http://php.example.com/wu?p=2",
    "http://localhost/li", "java.example.com/li", "",
]


def test_course_rankings_separate_ties(spark, monkeypatch):
    visits = visits_table(spark, URLS)
    monkeypatch.setattr(courses, "read_table", lambda s, r, n: visits)
    assert rows(courses.teacher_top_global(spark, "")) == [
        ("java", "li", 3), ("big_data", "wang", 2), ("big_data", "zhang", 2),
    ]
    assert sorted(rows(courses.teacher_top_per_subject(spark, ""))) == [
        ("big_data", "wang", 2, 1), ("big_data", "zhang", 2, 2), ("java", "li", 3, 1),
        ("php", "", 1, 1), ("php", "wu?p=2", 1, 2),
    ]
    assert sorted(rows(courses.teacher_top_distinct_counts(spark, ""))) == sorted([
        ("big_data", "wang", 2, 1), ("big_data", "li", 1, 2), ("java", "li", 3, 1), ("php", "", 1, 1),
    ])
    nested = {r.subject: [tuple(x) for x in r.top] for r in courses.teacher_top_nested(spark, "").collect()}
    assert nested["big_data"] == [(1, "wang", 2), (2, "zhang", 2)]
    assert sorted(rows(courses.subject_counts(spark, ""))) == [("big_data", 5, 3), ("java", 3, 1), ("php", 2, 2)]
    shares = {(r.subject, r.teacher): r.share for r in courses.teacher_share_in_subject(spark, "").collect()}
    assert abs(sum(v for (s, _), v in shares.items() if s == "big_data") - 1.0) < 1e-12
    rejected = {r.url: r.reason for r in courses.rejected_visits(visits).collect()}
    assert rejected == {"http://localhost/li": "host without a dot", "java.example.com/li": "no scheme", "": "empty url"}


def movie_tables(spark):
    users = spark.createDataFrame(
        [(1, "M", 18), (2, "M", 24), (3, "M", 25), (4, "F", 20), (5, "F", 40), (6, "M", 17), (7, "FEMALE", 20), (8, None, 20)],
        "user_id long, gender string, age int",
    )
    catalogue = spark.createDataFrame(
        [(10, "Alpha (1999)", "Drama"), (20, "Beta: Two", "Comedy|Drama"), (30, " Gamma  (2001) ", "War"),
         (50, "Unrated", "(no genres listed)")],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 10, 4), (2, 10, 4), (1, 20, 5), (4, 20, 5), (5, 20, 4), (3, 30, 2), (4, 30, 3), (5, 30, 3),
         (6, 30, 3), (2, 40, 5), (8, 10, None), (7, 30, 9)],
        "user_id long, movie_id long, rating int",
    ).withColumn("rated_at", F.lit(T0))
    return ratings, users, catalogue


def test_movie_rankings(spark):
    ratings, users, catalogue = movie_tables(spark)
    assert rows(movies.top_by_whole_mean(ratings, catalogue)) == [
        (10, 4, "Alpha (1999)"), (20, 4, "Beta: Two"), (30, 4, " Gamma  (2001) "),
    ]
    assert rows(movies.cohort_candidates(ratings, users)) == [
        (30, "FEMALE", 5), (20, "M", 3), (10, "M", 2), (40, "M", 1),
    ]
    women = users.where(F.col("gender") == "F")
    assert rows(movies.top_rated_by(ratings, women, catalogue)) == [(20, "Beta: Two", 2), (30, " Gamma  (2001) ", 2)]
    parsed = {r.movie_id: (r.name, r.year, r.genres) for r in movies.parse_titles(catalogue).collect()}
    assert parsed[10] == ("Alpha", 1999, ["Drama"])
    assert parsed[30] == ("Gamma ", 2001, ["War"])
    assert parsed[50] == ("Unrated", None, [])


def test_rating_checks_and_quantiles(spark):
    ratings, users, catalogue = movie_tables(spark)
    doubled = ratings.unionByName(ratings.limit(1))
    report = dict(rows(movies.validation_report(doubled, users, catalogue)))
    assert report == {"null_rating": 1, "out_of_range": 1, "unknown_user": 0, "unknown_movie": 1, "repeated_row": 1}
    quantiles = {r.genre: (r.cnt, r.p50, r.p90) for r in movies.genre_rating_quantiles(ratings, catalogue).collect()}
    assert quantiles["Drama"] == (5, 4, 5)
    assert quantiles["War"] == (4, 3, 3)


def test_latest_rating_wins(spark):
    later = datetime(2026, 3, 1)
    ratings = spark.createDataFrame(
        [(1, 10, 2, T0), (1, 10, 4, later), (1, 10, 3, later), (1, 10, 5, datetime(2025, 1, 1)), (1, 10, 6, datetime(2027, 1, 1))],
        "user_id long, movie_id long, rating int, rated_at timestamp",
    )
    assert rows(movies.current_ratings(ratings)) == [(1, 10, 4, later)]


def test_ip_province_counts_bounds_gaps_and_misses(spark):
    ranges = spark.createDataFrame(
        [(1, 16777472, 16778239, "福建"), (2, 16779264, 16843007, "广东"), (3, 16779264, 16843007, "aaa"),
         (4, 20, 10, "inverted")],
        "range_id long, start_ip long, end_ip long, province string",
    )
    # Addresses made up for the test.
    ips = ["1.0.0.255", "1.0.1.0", "1.0.3.255", "1.0.4.0", "1.1.0.7", "255.255.255.255", None, "1.2.3.4:80", "0.0.0.15"]
    log = spark.createDataFrame([(i, T0, ip) for i, ip in enumerate(ips)], "req_id long, log_time timestamp, ip string")
    assert rows(access.province_counts(log, ranges)) == [("aaa", 1), ("福建", 2), ("", 4)]


def test_staff_positions_in_order(spark):
    staff_rows = spark.createDataFrame(
        [("1", "xiaozhang", 25, 200), ("2", "xiaowang", 30, 250), ("3", "xiaoli", 25, 300), ("4", "xiaozhao", 35, 350),
         ("10", "ten", 25, 200), ("9", "nine", 25, 200), ("5", "nulls", None, 1)],
        "id string, name string, age int, works int",
    )
    assert rows(staff.sorted_staff(staff_rows)) == [
        ("3", "xiaoli", 25, 300, 1), ("1", "xiaozhang", 25, 200, 2), ("10", "ten", 25, 200, 3),
        ("9", "nine", 25, 200, 4), ("2", "xiaowang", 30, 250, 5), ("4", "xiaozhao", 35, 350, 6),
    ]
    assert sorted(rows(staff.rank_in_age(staff_rows))) == [
        ("1", 25, 200, 2), ("10", 25, 200, 2), ("2", 30, 250, 1), ("3", 25, 300, 1), ("4", 35, 350, 1), ("9", 25, 200, 2),
    ]


def test_current_rating_is_the_latest_then_the_highest(spark):
    old, new, ancient = datetime(2020, 1, 1), datetime(2020, 1, 1, 0, 0, 0, 1), datetime(1965, 5, 5)
    table = spark.createDataFrame(
        [(1, 1, 5, old), (1, 1, 2, new), (1, 1, 3, new), (1, 1, 9, datetime(2021, 1, 1)), (1, 2, 4, None),
         (1, 2, 1, ancient), (2, 2, 4, None), (2, 2, 5, None), (3, 1, None, new), (None, 1, 1, old)],
        "user_id long, movie_id long, rating int, rated_at timestamp",
    )
    found = {tuple(r) for r in movies.current_ratings(table).collect()}
    assert found == {(1, 1, 3, new), (1, 2, 1, ancient), (2, 2, 5, None), (None, 1, 1, old)}


def test_access_log_reports(spark, tmp_path):
    later = T0.replace(hour=13)
    # Requests made up for the test: one repeated, one without an address, one malformed.
    log = [
        (1, T0, "1.0.0.1", "a", "/x", 200),
        (1, T0, "1.0.0.1", "a", "/x", 200),
        (2, T0.replace(minute=59), "1.0.0.1", "a", "/x", 404),
        (3, later, "1.0.0.2", "a", "/y", 200),
        (4, T0, "1.0.9.9", "b", "/x", 200),
        (5, T0, "9.9.9.9", "b", "/z", 200),
        (6, T0, None, "a", "/w", 200),
        (7, T0, "bad", "a", "/w", 200),
    ]
    first = 1 << 24
    ranges = [(1, first, first + 255, "P", "C"), (2, first + 9 * 256, first + 9 * 256 + 255, "Q", None)]
    root = str(tmp_path)
    spark.createDataFrame(
        log, "req_id long, log_time timestamp, ip string, host string, path string, status int"
    ).write.parquet(f"{root}/access_log.parquet")
    spark.createDataFrame(
        ranges, "range_id long, start_ip long, end_ip long, province string, city string"
    ).write.parquet(f"{root}/ip_ranges.parquet")

    def found(job):
        return set(rows(job(spark, root)))

    assert rows(access.ip_province_counts(spark, root)) == [("", 1), ("Q", 1), ("P", 4)]
    assert rows(access.top_client_ips(spark, root)) == [
        ("1.0.0.1", 2), ("1.0.0.2", 1), ("1.0.9.9", 1), ("9.9.9.9", 1), ("bad", 1)
    ]
    assert found(access.hourly_status_counts) == {(T0, 200, 5), (T0, 404, 1), (later, 200, 1)}
    assert found(access.host_top_paths) == {
        ("a", 1, "/w", 2), ("a", 2, "/x", 2), ("a", 3, "/y", 1), ("b", 1, "/x", 1), ("b", 2, "/z", 1)
    }
    assert found(access.unmatched_ips) == {(9 * 0x01010101, 1)}
    assert found(access.province_distinct_ips) == {("P", 3, 2), ("Q", 1, 1), ("", 1, 1)}
    assert found(access.province_city_counts) == {("P", "C", 3), ("Q", None, 1), ("", None, 1)}
    assert found(access.province_hourly_counts) == {(T0, "P", 3), (later, "P", 1), (T0, "Q", 1), (T0, "", 1)}


def test_film_reports(spark, tmp_path):
    later = T0.replace(hour=13)
    # Ratings made up for the test: 9 is out of range, one value is missing, film 3 lists a genre twice.
    ratings = [(1, 1, 5, T0), (1, 2, 2, later), (2, 1, 4, T0), (2, 3, 3, T0), (2, 2, 9, T0), (3, 1, None, T0)]
    films = [(1, "One (1990)", "Drama|Comedy"), (2, "Two (1991)", "Drama"), (3, "Three (1992)", "Comedy|Comedy")]
    root = str(tmp_path)
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating int, rated_at timestamp").write.parquet(
        f"{root}/movie_ratings.parquet"
    )
    spark.createDataFrame(films, "movie_id long, title string, genres string").write.parquet(f"{root}/movies.parquet")
    spark.createDataFrame([(1, "F"), (2, "M"), (3, "M")], "user_id long, gender string").write.parquet(
        f"{root}/movie_users.parquet"
    )

    def found(job):
        return set(rows(job(spark, root)))

    assert found(movies.rating_histogram) == {(1, 5, 1), (1, 4, 1), (2, 2, 1), (2, 9, 1), (3, 3, 1)}
    assert found(movies.movie_avg_by_gender) == {(1, "F", 1, 5.0), (1, "M", 1, 4.0), (2, "F", 1, 2.0), (3, "M", 1, 3.0)}
    assert found(movies.user_activity) == {(1, 2, 3.5, T0, later), (2, 2, 3.5, T0, T0)}
    assert found(movies.genre_stats) == {("Drama", 3, 11 / 3), ("Comedy", 3, 4.0)}
    assert found(movies.genre_top_movies) == {
        ("Drama", 1, 1, 2), ("Drama", 2, 2, 1), ("Comedy", 1, 1, 2), ("Comedy", 2, 3, 1)
    }
