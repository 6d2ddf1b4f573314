"""The search index, rating periods, retention and the sales report."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta

import duckdb

from quarry.plans import raters, sales, search
from quarry.plans.courses import hourly_trend
from quarry.sources.tables import SCHEMAS, read_table

START = datetime(2026, 2, 1)


def test_search_finds_the_most_relevant_lines(spark, tmp_path):
    texts = ["The cat sat", "the CAT; the cat!", "a dog", "", "the end", "the the"] + ["the filler"] * 60
    lines = spark.createDataFrame(list(enumerate(texts)), SCHEMAS["text_lines"])
    search.write_index(lines, str(tmp_path / "i"))
    index = spark.read.parquet(str(tmp_path / "i"))
    assert [r.line_no for r in search.search(index, ["Cat", "cat"]).collect()] == [1, 0]
    df = Counter(r.word for r in index.collect())
    assert all(r.df == df[r.word] for r in index.collect())
    cat = index.where("word = 'cat' and line_no = 1").first()
    assert (cat.tf, cat.df) == (2, 2) and math.isclose(cat.score, 2 * math.log(len(texts) / 2))


def test_a_search_reads_only_files_that_can_hold_the_word(spark, data_dir, tmp_path):
    search.write_index(read_table(spark, f"{data_dir}/sf0.01", "text_lines"), str(tmp_path / "i"))
    index = spark.read.parquet(str(tmp_path / "i"))
    files = [(r["lo"], r["hi"]) for r in index.selectExpr("word", "input_file_name() f").groupBy("f").agg(
        {"word": "min"}).withColumnRenamed("min(word)", "lo").join(
        index.selectExpr("word", "input_file_name() f").groupBy("f").agg({"word": "max"}).withColumnRenamed("max(word)", "hi"), "f"
    ).collect()]
    files.sort()
    assert all(a[1] <= b[0] for a, b in zip(files, files[1:]))


def test_misspelt_words(spark):
    words = {"house": 50, "hous": 5, "houze": 5, "houses": 5, "hause": 6, "mouse": 400, "a": 30, "b": 3, "horses": 1}
    lines = spark.createDataFrame([(0, " ".join(w for w, n in words.items() for _ in range(n)))], SCHEMAS["text_lines"])
    got = {r.word: (r.cnt, r.meant, r.meant_cnt) for r in search.misspelt(lines).collect()}
    assert got == {"hous": (5, "house", 50), "houze": (5, "house", 50), "houses": (5, "house", 50), "b": (3, "a", 30)}


def test_rating_periods_have_no_gaps(spark):
    def row(day, stars, movie=1):
        return (1, movie, stars, START + timedelta(days=day))

    rows = [row(0, 3), row(1, 3), row(2, 5), row(2, 4), row(3, None), row(4, 9), row(5, 3), row(5, 3), row(1, 2, 7)]
    history = raters.rating_periods(spark.createDataFrame(rows, SCHEMAS["movie_ratings"]))
    day = {START + timedelta(days=d): d for d in range(9)} | {None: None}
    got = sorted(
        (r.movie_id, day[r.valid_from.replace(tzinfo=None)], day[r.valid_to and r.valid_to.replace(tzinfo=None)], r.rating)
        for r in history.collect()
    )
    assert got == [(1, 0, 2, 3), (1, 2, 5, 5), (1, 5, None, 3), (7, 1, None, 2)]
    assert {(r.movie_id, r.rating) for r in raters.ratings_as_of(history, START + timedelta(days=2)).collect()} == {(1, 5), (7, 2)}


def test_retention_lists_silent_months(spark, data_dir):
    rows = [(1, 1, 3, datetime(2025, 1, 31, 23, 59)), (2, 1, None, datetime(2025, 1, 1)), (1, 2, 3, datetime(2025, 4, 1)),
            (3, 1, 3, datetime(2025, 4, 2))]
    got = [tuple(r) for r in raters.retention(spark.createDataFrame(rows * 2, SCHEMAS["movie_ratings"])).collect()]
    first, last = datetime(2025, 1, 1).date(), datetime(2025, 4, 1).date()
    assert sorted(got) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5),
                           (last, 0, 1, 1, 1.0)]


def test_trend_fills_silent_hours(spark):
    visits = [(START + timedelta(hours=h), url) for h, url in
              [(0, "http://a.x/t"), (0, "http://a.x/u"), (3, "http://a.x/t"), (1, "http://b.x/"), (9, "nothing")]]
    got = sorted(tuple(r) for r in hourly_trend(spark.createDataFrame(visits, SCHEMAS["course_visits"])).select(
        "subject", "cnt", "mean_before").collect() if r.subject == "a")
    assert sorted(got, key=str) == sorted([("a", 2, None), ("a", 0, 2.0), ("a", 0, 1.0), ("a", 1, 2 / 3)], key=str)


def test_sales_report_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        con = duckdb.connect()
        for name in ("lineitem", "orders", "customer", "nation", "region"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
        want = {r[:4]: r[4:] for r in con.execute(sales.SALES_ROLLUP_SQL).fetchall()}
        got = {tuple(r)[:4]: tuple(r)[4:] for r in sales.sales_rollup(spark, root).collect()}
        assert got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9) for k in want)
        lines = read_table(spark, root, "lineitem").count()
        assert all(sum(v[0] for k, v in got.items() if k[0] == level) == lines for level in range(4))


def test_empty_tables(spark):
    def empty(name):
        return spark.createDataFrame([], SCHEMAS[name])

    ratings = empty("movie_ratings")
    for df in (raters.rating_periods(ratings), raters.retention(ratings), search.word_index(empty("text_lines")),
               search.misspelt(empty("text_lines")), hourly_trend(empty("course_visits")),
               sales.credited_purchases(empty("events"))):
        assert df.collect() == []
