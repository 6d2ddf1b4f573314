from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.sinks.jdbc import rename_by_position
from quarry.sinks.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS
from quarry.sources.text import parse_delimited, read_lines
from quarry.plans import words


def write_text(folder, name, lines):
    path = folder / name
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_read_lines_keeps_blank_lines(spark, tmp_path):
    path = write_text(tmp_path, "wc.txt", ["a b a", "", "  ", "b"])
    assert [r.value for r in read_lines(spark, path).collect()] == ["a b a", "", "  ", "b"]
    counts = dict((r.word, r.cnt) for r in words.word_counts_from_text(spark, path).collect())
    assert counts == {"a": 2, "b": 2, "": 1}


RATING_FIELDS = [(0, "user_id", "bigint"), (1, "movie_id", "bigint"), (2, "rating", "int")]


def test_parse_delimited_layouts(spark, tmp_path):
    path = write_text(tmp_path, "ratings.dat", ["1::10::4::978300760", "2::20::5::978300761"])
    got = parse_delimited(read_lines(spark, path), "::", RATING_FIELDS).collect()
    assert [tuple(r) for r in got] == [(1, 10, 4), (2, 20, 5)]
    path = write_text(tmp_path, "emp.csv", ['2,"Bo",,2021/3/9,1600,300,30,extra'])
    emp = parse_delimited(read_lines(spark, path), ",", [(1, "name", "string"), (4, "sale", "int"), (5, "money", "int")])
    assert [tuple(r) for r in emp.collect()] == [('"Bo"', 1600, 300)]
    path = write_text(tmp_path, "ip.txt", ["1.0.1.0|1.0.3.255|16777472|16778239|x|x|福建"])
    ip = parse_delimited(read_lines(spark, path), "|", [(2, "start_ip", "bigint"), (3, "end_ip", "bigint"), (6, "province", "string")])
    assert [tuple(r) for r in ip.collect()] == [(16777472, 16778239, "福建")]


@pytest.mark.parametrize(
    "bad_line, sep, fields",
    [
        ("1::10::4.5::0", "::", RATING_FIELDS),
        ("1::10", "::", RATING_FIELDS),
        ("1,Ada,clerk,2020-01-05,800,,20", ",", [(4, "sale", "int"), (5, "money", "int")]),
        ("id,name,job,date,sale,money,number", ",", [(4, "sale", "int")]),
    ],
)
def test_bad_lines_fail_or_drop(spark, tmp_path, bad_line, sep, fields):
    good = "1::10::4::0" if sep == "::" else "1,Ada,clerk,2020-01-05,800,5,20"
    path = write_text(tmp_path, "in.txt", [good, bad_line])
    lines = read_lines(spark, path)
    with pytest.raises(PySparkException):
        parse_delimited(lines, sep, fields, on_error="fail").select(fields[0][1]).collect()
    assert parse_delimited(lines, sep, fields, on_error="drop").count() == 1
    flagged = parse_delimited(lines, sep, fields, on_error="flag")
    assert [r._bad for r in flagged.collect()] == [False, True]


def test_rename_by_position(spark):
    df = spark.createDataFrame([("a", 1)], "province string, cnt bigint")
    assert rename_by_position(df, ["PROV", "N"]).columns == ["PROV", "N"]
    with pytest.raises(ValueError):
        rename_by_position(df, ["only_one"])


def test_merge_keyed_newer_wins_and_reruns_are_idempotent(spark, tmp_path):
    table = str(tmp_path / "latest")
    schema = SCHEMAS["movie_ratings"]
    t1, t2, t3 = datetime(2026, 1, 1), datetime(2026, 2, 1), datetime(2026, 3, 1)
    first = spark.createDataFrame([(1, 10, 3, t2), (2, 10, 4, t1)], schema)
    merge_keyed(first, table, ["user_id", "movie_id"], newer=["rated_at", "rating"])
    late_old = spark.createDataFrame([(1, 10, 5, t1), (3, 30, 1, t3)], schema)
    for _ in range(2):
        merge_keyed(late_old, table, ["user_id", "movie_id"], newer=["rated_at", "rating"])
    got = sorted(tuple(r) for r in read_keyed(spark, table, schema).collect())
    assert got == [(1, 10, 3, t2), (2, 10, 4, t1), (3, 30, 1, t3)]


def test_stopped_and_repeated_merges_lose_and_double_nothing(spark, tmp_path, monkeypatch):
    from quarry.sinks import keyed

    table = str(tmp_path / "t")
    schema = spark.createDataFrame([], "k long, v long").schema
    merges = [[(i, step) for i in range(step, step + 5)] for step in range(12)]
    monkeypatch.setattr(keyed, "COMPACT_AFTER", 4)
    want = {}
    for step, rows in enumerate(merges):
        updates = spark.createDataFrame(rows, schema)
        if step % 3 == 1:
            # Stopped after writing its rows, before they were committed.
            with monkeypatch.context() as patch:
                patch.setattr(type(spark), "createDataFrame", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    merge_keyed(updates, table, ["k"], seq=step)
            assert {r.k: r.v for r in read_keyed(spark, table, schema).collect()} == want
        for _ in range(1 + step % 2):
            merge_keyed(updates, table, ["k"], seq=step)
        want |= dict(rows)
        stored = read_keyed(spark, table, schema).collect()
        assert len(stored) == len(want) and {r.k: r.v for r in stored} == want


def test_upsert_jobs_rerun_leave_the_same_table(spark, data_dir, tmp_path):
    from quarry.plans import access, movies
    from quarry.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    ratings = read_table(spark, root, "movie_ratings")
    first = sorted(tuple(r) for r in movies.upsert_current_ratings(ratings, str(tmp_path / "r")).collect())
    again = sorted(tuple(r) for r in movies.upsert_current_ratings(ratings, str(tmp_path / "r")).collect())
    assert first == again == sorted(tuple(r) for r in movies.current_ratings(ratings).collect())
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    first = sorted(tuple(r) for r in access.upsert_daily_counts(log, ranges, str(tmp_path / "d")).collect())
    again = sorted(tuple(r) for r in access.upsert_daily_counts(log, ranges, str(tmp_path / "d")).collect())
    assert first == again == sorted(tuple(r) for r in access.daily_province_counts(log, ranges).collect())


def test_loads_route_rejected_rows_to_quarantine(spark, data_dir, tmp_path):
    from quarry.plans import access, courses, movies
    from quarry.sources.tables import read_table

    root = f"{data_dir}/odd"
    ratings = read_table(spark, root, "movie_ratings")
    kept = movies.load_ratings(ratings, str(tmp_path / "r"), str(tmp_path / "rq"))
    rejected = spark.read.parquet(str(tmp_path / "rq"))
    total = ratings.count()
    assert kept.count() == movies.valid(ratings).distinct().count()
    assert rejected.count() + movies.valid(ratings).count() == total
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"null rating", "rating out of range"}

    visits = read_table(spark, root, "course_visits")
    stored = courses.load_visits(visits, str(tmp_path / "v"), str(tmp_path / "vq"))
    assert stored.count() + spark.read.parquet(str(tmp_path / "vq")).count() == visits.count()

    log = read_table(spark, root, "access_log")
    requests = access.load_access_log(log, str(tmp_path / "a"), str(tmp_path / "aq"))
    bad = spark.read.parquet(str(tmp_path / "aq"))
    assert requests.select("req_id").distinct().count() == requests.count()
    assert bad.where("ip IS NULL").count() == log.where("ip IS NULL").count()
    assert requests.join(bad, "req_id", "left_semi").count() == 0


_TEXT = st.text(alphabet="abcXYZ 日本é,'\"-", min_size=1, max_size=6)


@settings(max_examples=20, deadline=None)
@given(
    st.sampled_from(["::", "|", ","]),
    st.lists(st.tuples(st.integers(-(10**12), 10**12), _TEXT, st.integers(-5, 5000)), min_size=1, max_size=15),
)
def test_delimited_round_trip(spark, sep, records):
    records = [(a, b.replace(sep[0], "_"), c) for a, b, c in records]
    lines = spark.createDataFrame([(sep.join([str(a), b, str(c), "ignored"]),) for a, b, c in records], "value string")
    parsed = parse_delimited(lines, sep, [(0, "a", "bigint"), (1, "b", "string"), (2, "c", "int")])
    assert [tuple(r) for r in parsed.collect()] == records
