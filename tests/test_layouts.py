"""Jobs that must store their output in a given layout do so."""

import os
import re

from quarry.plans import access, courses


def folders(df, key):
    return {m.group(1) for f in df.inputFiles() for m in [re.search(rf"/{key}=([^/]*)/", f)] if m}


def test_page_counts_are_stored_one_folder_per_subject(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = courses.teacher_counts_partitioned(spark, root)
    subjects = {r.subject for r in stored.select("subject").distinct().collect()}
    assert len(folders(stored, "subject")) == len(subjects)
    assert len(stored.inputFiles()) <= 3 * len(subjects)


def test_a_log_without_valid_requests_loads_as_an_empty_table(spark, tmp_path):
    from quarry.sources.tables import SCHEMAS

    log = spark.createDataFrame([], SCHEMAS["access_log"])
    assert access.load_access_log(log, str(tmp_path / "a"), str(tmp_path / "b")).count() == 0


def test_loaded_requests_are_stored_by_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = access.access_log_load(spark, root)
    days = folders(stored, "day")
    assert len(days) >= 28
    assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}", d) for d in days)
