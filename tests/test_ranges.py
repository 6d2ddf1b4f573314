import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators.ranges import normalize_ranges, range_lookup, range_overlaps

RANGE_SCHEMA = "range_id long, start_ip long, end_ip long, province string"

ranges_strategy = st.lists(
    st.tuples(st.integers(0, 300_000), st.integers(-5, 200_000), st.sampled_from(["a", "b", "c ", ""])),
    min_size=0,
    max_size=25,
)


def brute_label(key, ranges):
    hits = sorted((lo, hi, p, rid) for rid, lo, hi, p in ranges if lo <= hi and lo <= key <= hi)
    return hits[0][2] if hits else ""


def make_ranges(spark, raw):
    rows = [(i, lo, lo + width, p) for i, (lo, width, p) in enumerate(raw)]
    return rows, spark.createDataFrame(rows, RANGE_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(ranges_strategy, st.lists(st.integers(-10, 600_000), min_size=1, max_size=40))
def test_lookup_matches_brute_force(spark, raw, keys):
    rows, ranges = make_ranges(spark, raw)
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, ip_num long")
    labelled = range_lookup(
        facts, "ip_num", normalize_ranges(ranges, order=("province", "range_id")), ["province"], {"province": ""}
    )
    got = sorted((r.row, r.province) for r in labelled.collect())
    assert got == [(i, brute_label(k, rows)) for i, k in enumerate(keys)]


@settings(max_examples=15, deadline=None)
@given(ranges_strategy)
def test_normalized_ranges_are_disjoint_and_keep_winners(spark, raw):
    rows, ranges = make_ranges(spark, raw)
    norm = sorted(tuple(r) for r in normalize_ranges(ranges).select("start_ip", "end_ip", "province").collect())
    for (lo1, hi1, _), (lo2, _, _) in zip(norm, norm[1:]):
        assert hi1 < lo2
    probes = {lo for _, lo, _, _ in rows} | {hi for _, _, hi, _ in rows} | {hi + 1 for _, _, hi, _ in rows}
    for key in probes:
        label = next((p for lo, hi, p in norm if lo <= key <= hi), "")
        assert label == brute_label(key, rows)


@settings(max_examples=15, deadline=None)
@given(ranges_strategy)
def test_overlaps_match_all_pairs(spark, raw):
    rows, ranges = make_ranges(spark, raw)
    got = sorted(tuple(r) for r in range_overlaps(ranges).collect())
    valid = [(i, lo, hi) for i, lo, hi, _ in rows if lo <= hi]
    want = sorted(
        (a, b, min(ha, hb) - max(la, lb) + 1)
        for a, la, ha in valid
        for b, lb, hb in valid
        if a < b and la <= hb and lb <= ha
    )
    assert got == want


def test_lookup_keeps_every_row_and_plans_a_hash_join(spark):
    rng = random.Random(3)
    starts = sorted(rng.sample(range(0, 1 << 32, 4096), 300))
    rows = [(i, s, s + rng.randint(0, 3000), f"p{i % 7}") for i, s in enumerate(starts)]
    ranges = spark.createDataFrame(rows, RANGE_SCHEMA)
    facts = spark.createDataFrame([(rng.randint(0, (1 << 32) - 1),) for _ in range(2000)], "ip_num long")
    labelled = range_lookup(facts, "ip_num", normalize_ranges(ranges), ["province"], {"province": ""})
    assert labelled.count() == 2000
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_wide_ranges_pick_coarse_buckets(spark):
    huge = (1 << 62) - 1
    rows = [(i, i * 10, huge - i, f"p{i}") for i in range(50)] + [(99, -(1 << 40), -5, "neg")]
    ranges = spark.createDataFrame(rows, RANGE_SCHEMA)
    keys = [0, 15, 1 << 40, huge, huge + 1, -(1 << 39), -4]
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, ip_num long")
    labelled = range_lookup(facts, "ip_num", normalize_ranges(ranges), ["province"], {"province": ""})
    got = sorted((r.row, r.province) for r in labelled.collect())
    assert got == [(i, brute_label(k, rows)) for i, k in enumerate(keys)]
