"""The physical plans stay JVM-side and use the intended strategies."""

import os

from pyspark.sql import functions as F

from quarry.operators.ranking import top_k, top_k_per_group
from quarry.plans import access, courses, movies, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python_nodes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (courses.teacher_counts, movies.movie_top_avg, access.access_log_enriched, movies.genre_stats):
        plan = plan_of(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    ranked = top_k_per_group(df, ["g"], [F.desc("v")], 2)
    ranked.collect()
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in ranked._jdf.queryExecution().sparkPlan().toString()


def test_global_top_k_takes_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 13).alias("v"), "id")
    assert "TakeOrderedAndProject" in plan_of(top_k(df, 3, [F.desc("v"), F.asc("id")]))


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(movies.movie_top_in_cohort(spark, root))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,F)" in plan
    assert "ReadSchema: struct<user_id:bigint,gender:string>" in plan


def test_range_lookup_broadcasts_the_checked_range_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(access.access_log_enriched(spark, root))
    assert "BroadcastHashJoin" in plan and "NestedLoopJoin" not in plan


def test_word_count_aggregates_partially(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    lines = words.read_table(spark, root, "text_lines")
    plan = plan_of(words.word_counts(lines))
    assert plan.count("HashAggregate") >= 2
