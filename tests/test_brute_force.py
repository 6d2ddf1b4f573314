"""Jobs without an SQL statement of their result, checked against plain
Python over the same rows."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq

from quarry.plans import access, courses, movies, words
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs

URL = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)")


def py_tokens(value):
    return [] if value != "" and value.rstrip(" ") == "" else value.rstrip(" ").split(" ")


def py_fold(token):
    lowered = token.lower()
    start, end = 0, len(lowered)
    while start < end and not lowered[start].isalnum():
        start += 1
    while end > start and not lowered[end - 1].isalnum():
        end -= 1
    return lowered[start:end]


def py_page(url):
    m = URL.match(url or "")
    if not m or "." not in m.group(1):
        return None
    return m.group(1).split(".")[0], url.rsplit("/", 1)[-1]


def test_folded_counts_match_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    want = Counter()
    for r in read_table(spark, root, "text_lines").collect():
        want.update(w for w in (py_fold(t) for t in py_tokens(r.value)) if w)
    got = {r.word: r.cnt for r in words.word_count_folded(spark, root).collect()}
    assert got == dict(want)


def test_daily_top_and_nested_match_python(spark, data_dir):
    root = f"{data_dir}/odd"
    counts, daily = Counter(), Counter()
    for r in read_table(spark, root, "course_visits").collect():
        page = py_page(r.url)
        if page:
            counts[page] += 1
            day = (r.visited_at.replace(tzinfo=None) if r.visited_at.tzinfo else r.visited_at)
            daily[(day.date(), *page)] += 1
    best = {}
    for (day, subject, teacher), cnt in daily.items():
        key = (day, subject)
        if key not in best or (-cnt, teacher) < (-best[key][1], best[key][0]):
            best[key] = (teacher, cnt)
    got = {(r.day, r.subject): (r.teacher, r.cnt) for r in courses.teacher_daily_top(spark, root).collect()}
    assert got == best
    by_subject = defaultdict(list)
    for (subject, teacher), cnt in counts.items():
        by_subject[subject].append((-cnt, teacher))
    nested = {r.subject: [tuple(x) for x in r.top] for r in courses.teacher_top_nested(spark, root).collect()}
    assert nested == {
        s: [(i + 1, t, -c) for i, (c, t) in enumerate(sorted(v)[:2])] for s, v in by_subject.items()
    }


def test_genre_quantiles_hit_the_exact_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    genres = {r.movie_id: r.genres for r in read_table(spark, root, "movies").collect()}
    values = defaultdict(list)
    for r in read_table(spark, root, "movie_ratings").collect():
        if r.rating is not None and 1 <= r.rating <= 5 and r.movie_id in genres:
            g = genres[r.movie_id]
            for genre in ([] if g == "(no genres listed)" else g.split("|")):
                values[genre].append(r.rating)
    got = {r.genre: r for r in movies.approx_rating_quantiles_per_genre(spark, root).collect()}
    assert got.keys() == values.keys()
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre].cnt == n
        for q, est in ((0.5, got[genre].p50), (0.9, got[genre].p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_host_link_rank_matches_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    seen, edges, nodes = set(), Counter(), set()
    for r in read_table(spark, root, "access_log").collect():
        if r.req_id in seen:
            continue
        seen.add(r.req_id)
        host = r.host.lower()
        nodes.add(host)
        m = re.match(r"^https?://([^/:?#]*)", r.referer or "")
        if m:
            nodes.add(m.group(1).lower())
            edges[(m.group(1).lower(), host)] += 1
    order = sorted(nodes)
    idx = {h: i for i, h in enumerate(order)}
    n = len(order)
    w = np.zeros((n, n))
    for (u, v), c in edges.items():
        w[idx[v], idx[u]] += c
    out = w.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(3000):
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + 0.85 * (w @ np.divide(rank, out, out=np.zeros(n), where=out > 0) + dangling / n)
    got = {r.host: r.rank for r in access.host_link_rank(spark, root).collect()}
    assert got.keys() == set(order)
    for h in order:
        assert abs(got[h] - rank[idx[h]]) < 1e-8


def test_hourly_windows_publish_closed_hours(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing = tmp_path / "in"
    landing.mkdir()
    table = pq.read_table(table_path(src, "access_log"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/access_log-0.parquet")
    pq.write_table(table.slice(half), f"{landing}/access_log-1.parquet")
    ranges = read_table(spark, src, "ip_ranges")
    out, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    jobs._run(jobs.start_province_hourly_windows(spark, str(landing), ranges, out, ck, max_files_per_trigger=1))
    got = {(r.window_start, r.province): r.cnt for r in spark.read.parquet(out).collect()}
    log = access.label_provinces(
        access.usable_requests(read_table(spark, src, "access_log")).select("log_time", "ip_num"), ranges
    ).collect()
    first_half_max = max(r.log_time for r in read_table(spark, src, "access_log").limit(half).collect())
    watermark = max(r.log_time for r in log) - timedelta(hours=2)
    want = Counter()
    for r in log:
        start = r.log_time.replace(minute=0, second=0, microsecond=0)
        want[(start, r.province)] += 1
    assert got
    for (start, province), cnt in got.items():
        assert start + timedelta(hours=1) <= watermark
        assert cnt <= want[(start, province)]
    closed_early = [k for k in want if k[0] + timedelta(hours=1) <= first_half_max - timedelta(hours=2)]
    assert all(k in got for k in closed_early)
