"""Streams fed in two rounds from the same checkpoint must end equal to the
batch answer over all rows: nothing lost, nothing counted twice."""

import shutil

import pyarrow.parquet as pq

from quarry.plans import access, courses, movies, words
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs


def land(src_root, landing, name, parts, which):
    table = pq.read_table(table_path(src_root, name))
    step = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * step, step), f"{landing}/{name}-{i:04d}.parquet")


def run_twice(start, src_root, landing, name, **kw):
    land(src_root, landing, name, 4, [0, 1])
    jobs._run(start(**kw))
    land(src_root, landing, name, 4, [2, 3])
    jobs._run(start(**kw))
    jobs._run(start(**kw))


def key_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_resumes(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, table, ck = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "ck")
    landing.mkdir()
    run_twice(lambda: jobs.start_word_count(spark, str(landing), table, ck, max_files_per_trigger=1),
              src, str(landing), "text_lines")
    got = key_rows(jobs._keyed_table(spark, table, [("word", jobs.T.StringType()), ("cnt", jobs.T.LongType())]))
    assert got == key_rows(words.word_counts(read_table(spark, src, "text_lines")))


def test_ratings_latest_resumes_and_ignores_older_rows(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, table, ck = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "ck")
    landing.mkdir()
    run_twice(lambda: jobs.start_ratings_latest(spark, str(landing), table, ck), src, str(landing), "movie_ratings")
    stored = jobs.read_keyed(spark, table, jobs.SCHEMAS["movie_ratings"])
    assert key_rows(stored) == key_rows(movies.current_ratings(read_table(spark, src, "movie_ratings")))


def test_teacher_ranking_resumes(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.01"
    landing, table, ck = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "ck")
    landing.mkdir()
    run_twice(lambda: jobs.start_teacher_top_per_subject(spark, str(landing), table, ck, max_files_per_trigger=1),
              src, str(landing), "course_visits")
    schema = "subject string, teacher string, cnt long, rnk int"
    ranking = jobs.read_keyed(spark, f"{table}/ranking", spark.createDataFrame([], schema).schema)
    want = courses.top_k_per_group(
        courses.page_counts(read_table(spark, src, "course_visits")), ["subject"],
        [courses.F.desc("cnt"), courses.F.asc("teacher")], 2,
    ).select("subject", "teacher", "cnt", "rnk")
    assert key_rows(ranking) == key_rows(want)


def test_access_log_load_drops_late_repeats(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, out = tmp_path / "in", tmp_path / "out"
    landing.mkdir()

    def start():
        return jobs.start_access_log_load(
            spark, str(landing), str(out / "req"), str(out / "bad"), str(out / "ck"), max_files_per_trigger=1
        )

    run_twice(start, src, str(landing), "access_log")
    # Land the first slice again under a new name: its requests are repeats.
    land(src, str(landing), "access_log", 4, [0])
    shutil.copy(f"{landing}/access_log-0000.parquet", f"{landing}/access_log-9999.parquet")
    jobs._run(start())
    got = spark.read.parquet(str(out / "req")).drop("batch_id")
    good, _ = access.load_requests(read_table(spark, src, "access_log"))
    assert key_rows(got) == key_rows(good)


def test_province_counts_stream_counts_every_row(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, table, ck = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "ck")
    landing.mkdir()
    ranges = read_table(spark, src, "ip_ranges")
    run_twice(lambda: jobs.start_ip_province_counts(spark, str(landing), ranges, table, ck), src, str(landing), "access_log")
    got = key_rows(jobs._keyed_table(spark, table, [("province", jobs.T.StringType()), ("cnt", jobs.T.LongType())]))
    assert got == key_rows(access.province_counts(read_table(spark, src, "access_log"), ranges))


def test_streams_read_tables_of_one_file_and_of_many(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    names = ("text_lines", "course_visits", "movie_ratings", "access_log", "ip_ranges")
    for name in names:
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (
        jobs.stream_word_count,
        jobs.stream_teacher_counts,
        jobs.stream_teacher_top_per_subject,
        jobs.stream_movie_rating_stats,
        jobs.stream_ratings_latest,
        jobs.stream_ip_province_counts,
        jobs.stream_access_log_load,
        jobs.stream_province_hourly_windows,
    ):
        one = key_rows(job(spark, src))
        assert one and key_rows(job(spark, str(tmp_path))) == one


def test_jobs_continue_in_a_fixed_folder(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    spark.conf.set("spark.quarry.tables.dir", str(tmp_path))
    try:
        for job in (jobs.stream_word_count, jobs.stream_ratings_latest, movies.ratings_latest, access.province_daily_counts_upsert):
            assert key_rows(job(spark, src)) == key_rows(job(spark, src)) != []
    finally:
        spark.conf.unset("spark.quarry.tables.dir")
