"""One key holding a third of all rows still gives exact results, and the
plans combine that key before any shuffle."""

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from quarry.plans import access, courses

T0 = datetime(2026, 2, 1)


def test_hot_address_is_combined_before_the_shuffle(spark):
    rng = random.Random(11)
    # Addresses made up for the test; one proxy sends a third of the requests.
    ips = ["10.0.0.1"] * 3000 + [f"10.{rng.randint(0, 3)}.{rng.randint(0, 255)}.{rng.randint(0, 255)}" for _ in range(6000)]
    log = spark.createDataFrame([(i, T0, ip) for i, ip in enumerate(ips)], "req_id long, log_time timestamp, ip string")
    ranges = spark.createDataFrame(
        [(i, (10 << 24) + i * (1 << 16), (10 << 24) + (i + 1) * (1 << 16) - 1, f"p{i}") for i in range(4)],
        "range_id long, start_ip long, end_ip long, province string",
    )
    got = dict((r.province, r.cnt) for r in access.province_counts(log, ranges).collect())
    want = Counter(f"p{int(ip.split('.')[1])}" for ip in ips)
    assert got == dict(want)
    plan = access.requests_per_address(log, distinct_requests=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") > plan.index("Exchange")


def test_hot_page_ranking(spark):
    # Course URLs made up for the test; one page takes a third of all visits.
    urls = ["http://hot.example.com/star"] * 2000 + [
        f"http://hot.example.com/t{i % 97}" for i in range(2000)
    ] + [f"http://cold.example.com/t{i % 13}" for i in range(2000)]
    visits = spark.createDataFrame([(T0, u) for u in urls], "visited_at timestamp, url string").repartition(6)
    ranked = courses.top_k_per_group(courses.page_counts(visits), ["subject"], [F.desc("cnt"), F.asc("teacher")], 2)
    got = sorted((r.subject, r.rnk, r.teacher, r.cnt) for r in ranked.collect())
    assert got[:2] == [("cold", 1, "t0", 154), ("cold", 2, "t1", 154)]
    assert got[2:] == [("hot", 1, "star", 2000), ("hot", 2, "t0", 21)]
