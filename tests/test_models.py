import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from quarry.operators.graph import pagerank
from quarry.operators.sketches import heavy_hitters
from quarry.plans import access, words
from quarry.plans.movies import current_ratings
from quarry.sources.tables import read_table


def brute_similar(cells, k=5, min_common=3):
    by_item = {}
    for u, i, v in cells:
        by_item.setdefault(i, {})[u] = v
    norm = {i: math.sqrt(sum(v * v for v in vec.values())) for i, vec in by_item.items()}
    out = []
    for a, va in by_item.items():
        scored = []
        for b, vb in by_item.items():
            common = set(va) & set(vb)
            if a != b and len(common) >= min_common:
                scored.append((-sum(va[u] * vb[u] for u in common) / (norm[a] * norm[b]), b, len(common)))
        for rnk, (neg, b, c) in enumerate(sorted(scored)[:k], 1):
            out.append((a, rnk, b, round(-neg, 9), c))
    return sorted(out)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, w double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.rank for r in pagerank(e, n, tolerance=1e-13).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(5, 0.2)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / 5 + 0.85 * (m @ np.divide(r, out, out=np.zeros(5), where=out > 0) + dangling / 5)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_heavy_hitters_bounds(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.01", "text_lines")
    exact = Counter()
    for r in lines.collect():
        v = r.value
        exact.update([] if v != "" and v.rstrip(" ") == "" else v.rstrip(" ").split(" "))
    total = sum(exact.values())
    got = {r.word: r.est for r in words.frequent_words(lines.repartition(8)).collect()}
    for word, cnt in exact.items():
        if cnt > 0.001 * total:
            assert word in got
        if cnt < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total


def test_heavy_hitters_with_more_tokens_than_the_sketch_holds(spark):
    common = {f"w{i}": 3_000 - 200 * i for i in range(12)}
    rows = spark.range(600_000).select(F.concat(F.lit("rare"), F.col("id")).alias("word"))
    for word, cnt in common.items():
        rows = rows.unionByName(spark.range(cnt).select(F.lit(word).alias("word")))
    total = 600_000 + sum(common.values())
    got = {r["item"]: r.est for r in heavy_hitters(rows, "word", 0.002, 0.001).collect()}
    assert {w for w, c in common.items() if c > 0.002 * total} <= got.keys()
    assert all(common.get(w, 1) >= 0.001 * total and abs(e - common[w]) <= 0.001 * total for w, e in got.items())


def test_visitors_per_host_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log = read_table(spark, root, "access_log").where("ip is not null")
    exact = {r.host: r.n for r in log.groupBy("host").agg(F.countDistinct("ip").alias("n")).collect()}
    found = access.approx_distinct_visitors_per_host(spark, root)
    for row in found.collect():
        estimate, real = row[found.columns[-1]], exact[row["host"]]
        assert abs(estimate - real) <= max(50, 0.05 * real)


def test_distinct_estimates_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.province: (r.cnt, r.ips) for r in access.approx_distinct_ips_per_province(spark, root).collect()}
    exact = {r.province: (r.cnt, r.ips) for r in access.province_distinct_ips(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for p, (cnt, ips) in exact.items():
        assert approx[p][0] == cnt
        assert abs(approx[p][1] - ips) <= (0.05 * ips if ips >= 1000 else 50)


def test_daily_sketches_merge_over_any_days(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    daily = access.daily_address_sketches(log, ranges).where(F.col("day") <= F.to_date(F.lit("2026-02-07")))
    week = {
        r.province: r.ips
        for r in daily.groupBy("province").agg(F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias("ips")).collect()
    }
    requests = access.unique_requests(access.usable_requests(log).select("req_id", "log_time", "ip_num"))
    first_week = requests.where(access.utc_day(F.col("log_time")) <= F.to_date(F.lit("2026-02-07")))
    exact = {
        r.province: r.ips
        for r in access.label_provinces(first_week, ranges).groupBy("province").agg(F.countDistinct("ip_num").alias("ips")).collect()
    }
    assert week.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(week[p] - n) <= (0.05 * n if n >= 1000 else 50)
