"""Visits, request rates, sessions and credited purchases of made-up activity in
which one key holds a third of all rows, against plain Python."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans.sales import credited_purchases
from quarry.plans.visits import page_flow, peak_rates, visits
from quarry.sources.tables import SCHEMAS
from quarry.streaming.sessions import merged_sessions, read_sessions, sessions_of, start_event_sessions

START = datetime(2026, 2, 1)
GAP = timedelta(minutes=30)


@pytest.fixture(scope="module")
def requests():
    rng = random.Random(5)
    rows = []
    for req_id in range(3000):
        ip = "10.0.0.1" if req_id % 3 == 0 else f"10.0.1.{rng.randrange(40)}"
        # Whole seconds make ties and pauses of exactly 30 minutes.
        at = START + timedelta(seconds=rng.choice([rng.randrange(4 * 86_400), 1800 * rng.randrange(190)]))
        rows.append((req_id, at, ip, f"h{rng.randrange(3)}", f"/p{rng.randrange(4)}?q={req_id}", None, None, 200, 1))
    rows += rng.sample(rows, 200)
    return [*rows, (9999, START, None, "h", "/", None, None, 200, 1)]


def by_visitor(requests):
    visits = {}
    for r in sorted({r for r in requests if r[2]}, key=lambda r: (r[2], r[1], r[0])):
        of_ip = visits.setdefault(r[2], [])
        if not of_ip or r[1] - of_ip[-1][-1][1] >= GAP:
            of_ip.append([])
        of_ip[-1].append(r)
    return visits


def plain(df):
    return sorted(tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in df.collect())


def test_visits(spark, requests):
    want = [
        (ip, v[0][1], v[-1][1], len(v), len({r[3] for r in v}), v[0][4], v[-1][4])
        for ip, of_ip in by_visitor(requests).items()
        for v in of_ip
    ]
    got = visits(spark.createDataFrame(requests, SCHEMAS["access_log"]).repartition(5))
    assert plain(got) == sorted(want)
    # Requests of one address are dealt by time; only their sums per slot meet in one task.
    plan = re.sub(r"#\d+L?", "", got._jdf.queryExecution().executedPlan().toString())
    assert re.search(r"hashpartitioning\(ip, \w+, \d+\)", plan)


def test_page_flow_balances(spark, requests):
    want = Counter()
    for of_ip in by_visitor(requests).values():
        for v in of_ip:
            pages = [None, *(r[3] + r[4].split("?")[0] for r in v), None]
            want.update(zip(pages, pages[1:]))
    got = {(r.page, r.next_page): r.cnt for r in page_flow(spark.createDataFrame(requests, SCHEMAS["access_log"])).collect()}
    assert got == dict(want)


def test_peak_rates(spark, requests):
    want = []
    for ip, of_ip in by_visitor(requests).items():
        times = [r[1] for v in of_ip for r in v]
        counts = {t: sum(t <= x < t + timedelta(seconds=60) for x in times) for t in set(times)}
        peak = max(counts.values())
        want.append((ip, len(times), peak, min(t for t in counts if counts[t] == peak)))
    log = spark.createDataFrame(requests, SCHEMAS["access_log"])
    assert plain(peak_rates(log)) == sorted(want)
    assert plain(peak_rates(log, block_seconds=60)) == sorted(want)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(6)
    rows = [
        (i, START + timedelta(minutes=rng.randrange(6000)), 1 if i % 3 == 0 else rng.randrange(2, 30),
         rng.choice(["click", "purchase", "view"]), float(i), None)
        for i in range(1500)
    ]
    rows += rng.sample(rows, 100)
    return [*rows, (7, None, 1, "purchase", 1.0, None), (8, START, None, "purchase", 1.0, None), (9, None, 1, "click", 1.0, None)]


def test_purchases_are_credited_to_the_last_click(spark, events):
    want = []
    for e in set(events):
        if e[3] == "purchase":
            clicks = [(c[1], c[0]) for c in events if c[3] == "click" and c[2] == e[2] and c[1] and e[1] and c[1] < e[1]]
            at, click = max(clicks, default=(None, None))
            want.append((e[0], e[2], e[1], e[4], click, at))
    got = credited_purchases(spark.createDataFrame(events, SCHEMAS["events"]).repartition(4))
    rows = [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_streamed_sessions_join_across_late_files(spark, events, tmp_path):
    landing, table, checkpoint = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "c")
    landing.mkdir()
    everything = spark.createDataFrame(events, SCHEMAS["events"])
    for part in range(4):
        names = SCHEMAS["events"].names
        columns = dict(zip(names, map(list, zip(*events[part::4], *events[:20]))))
        types = zip(names, (pa.int64(), pa.timestamp("us"), pa.int64(), pa.string(), pa.float64(), pa.string()))
        pq.write_table(pa.table(columns, schema=pa.schema(list(types))), f"{landing}/events-{part}.parquet")
        query = start_event_sessions(spark, str(landing), table, checkpoint)
        query.awaitTermination()
    want = plain(sessions_of(everything.distinct()))
    assert plain(read_sessions(spark, table)) == want
    # A repeated batch starts from what it found the first time.
    assert read_sessions(spark, table, before=0).count() == 0
    assert 0 < read_sessions(spark, table, before=2).count()


def test_a_late_event_joins_two_sessions(spark):
    def session(first, last, n):
        return (1, START + timedelta(minutes=first), START + timedelta(minutes=last), n, 0)

    from quarry.streaming.sessions import SESSIONS

    stored = spark.createDataFrame([session(0, 10, 3), session(50, 60, 2), session(200, 200, 1)], SESSIONS)
    arrived = spark.createDataFrame([session(30, 30, 1)], SESSIONS)
    rows = {r.started_at.replace(tzinfo=None): r.events for r in merged_sessions(arrived, stored).collect()}
    assert rows == {START: 6, START + timedelta(minutes=50): 0, START + timedelta(minutes=200): 1}
