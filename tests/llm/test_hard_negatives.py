"""Hard negatives against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    usable = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and None not in v and all(map(math.isfinite, v)):
            usable[i] = (label, [math.floor(256 * x) for x in v])
    out = []
    for a, (label, v) in usable.items():
        if is_anchor(a):
            scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (other, w) in usable.items()
                            if i != a and len(w) == len(v))
            same = [(-s, i) for s, i, other in scored if other == label][:positives]
            for top, p in same:
                fit = [(-s, i) for s, i, other in scored if other != label and low * top <= -100 * s <= high * top]
                out += [(a, p, rank, i, top, s) for rank, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def vectors(seed, n, dims=12):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    common = [0.25] * dims
    rows = []
    for i in range(n):
        v = common if i % 3 == 0 else [x + rng.gauss(0, 0.6) for x in rng.choice(centres)]
        rows.append((i, [float(x) for x in v], rng.randrange(4), "made up"))
    return rows


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hn, "ITEM_ROWS", 16)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 4)


def as_stored(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_all_pairs_agree(spark, small_blocks, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(hn, "BROADCAST_BLOCKS", broadcast_blocks)
    df, rows = as_stored(spark, vectors(1, 400))
    got = sorted(tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 20 == 0).collect())
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert len(want) > 300 and got == want


def test_odd_rows(spark, small_blocks):
    big = 2**60 + 1
    rows = vectors(2, 60)
    rows += [(big, [1.0] * 12, 1, None), (big + 1, [0.5] * 12, 1, None), (big + 2, [0.6] * 12, 2, None), (None, [1.0] * 12, 1, None),
             (900, None, 1, None), (901, [], 1, None), (902, [], 2, None), (903, [1.0, None], 1, None), (904, [math.nan] * 12, 1, None),
             (905, [math.inf] * 12, 1, None), (906, [1.0, 2.0], 1, None), (907, [1.0, 1.0], 1, None), (908, [0.5, 1.0], 2, None),
             (909, [0.0] * 12, 1, None), (910, [1.0] * 12, None, None), (911, [3e5] * 12, 3, None), (912, [2e5] * 12, 3, None),
             (913, [1e5] * 12, 2, None)]
    df, rows = as_stored(spark, rows)
    got = sorted(tuple(r) for r in hn.hard_negatives(df.unionByName(df), F.col("vec_id") >= 0).collect())
    assert got == brute_force(rows, lambda i: True)
    assert hn.hard_negatives(df.where("false"), F.col("vec_id") >= 0).collect() == []


def test_bounds_hold(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    blocks = []
    for n in (30, 50):
        v = np.floor(256 * rng.normal(size=(n, 8)))
        v[:3] = 40
        lengths = np.linalg.norm(v, axis=1)
        blocks.append({"ids": np.arange(n), "vectors": v, "lengths": lengths,
                       "angles": hn._angles(v, lengths, [np.ones(8), np.eye(8)[0], np.ones(3)])})
    low, high = hn._score_bounds(*blocks)
    exact = blocks[0]["vectors"] @ blocks[1]["vectors"].T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high < 256 * 256 * 8).mean() > 0.1
