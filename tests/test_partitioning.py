"""Results do not depend on how the input is partitioned."""

import os

import pytest

from quarry.plans import access, courses, movies, staff, words
from quarry.sources.tables import read_table


def collected(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_ignore_input_partitioning(spark, data_dir, parts):
    root = os.path.join(data_dir, "odd")

    def load(name):
        return read_table(spark, root, name).repartition(parts)

    baseline = {
        "words": collected(words.word_counts(read_table(spark, root, "text_lines"))),
        "pages": sorted(collected(courses.page_counts(read_table(spark, root, "course_visits")))),
        "provinces": collected(access.province_counts(read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges"))),
        "staff": collected(staff.sorted_staff(read_table(spark, root, "staff_roster"))),
        "cohort": collected(movies.cohort_candidates(read_table(spark, root, "movie_ratings"), read_table(spark, root, "movie_users"))),
    }
    assert collected(words.word_counts(load("text_lines"))) == baseline["words"]
    assert sorted(collected(courses.page_counts(load("course_visits")))) == baseline["pages"]
    assert collected(access.province_counts(load("access_log"), load("ip_ranges"))) == baseline["provinces"]
    assert collected(staff.sorted_staff(load("staff_roster"))) == baseline["staff"]
    assert collected(movies.cohort_candidates(load("movie_ratings"), load("movie_users"))) == baseline["cohort"]
