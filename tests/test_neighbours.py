"""Neighbours by cosine against a comparison of all pairs, with a common vector."""

import math

import numpy as np
import pytest

from quarry.operators import neighbours
from quarry.sources.tables import SCHEMAS


def made(n, dims, seed, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, dims))
    rows = centres[rng.integers(20, size=n)] + spread * rng.normal(size=(n, dims))
    rows[::5] = centres[0]
    return [(i, [float(x) for x in v * (1 + i % 3)], None) for i, v in enumerate(rows.astype(np.float32).astype(float))]


def brute_force(rows, k=10):
    ids = np.array([r[0] for r in rows])
    v = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    sims = np.round(v @ v.T, 6)
    np.fill_diagonal(sims, -2)
    return {int(i): np.sort(s)[::-1][:k] for i, s in zip(ids, sims)}


@pytest.mark.parametrize(("exact", "broadcast_blocks"), [(True, 256), (False, 256), (False, 0)])
def test_neighbours(spark, monkeypatch, exact, broadcast_blocks):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbours, "BROADCAST_BLOCKS", broadcast_blocks)
    rows = made(900, 16, 1, 0.3)
    found = {}
    for r in neighbours.cosine_neighbours(spark.createDataFrame(rows, SCHEMAS["embeddings"]), exact=exact).collect():
        found.setdefault(r.vec_id, {})[r.rnk] = (r.other_id, r.sim)
    want = brute_force(rows)
    assert found.keys() == want.keys()
    good = 0
    for i, best in found.items():
        assert sorted(best) == list(range(1, 11)) and len({o for o, _ in best.values()} - {i}) == 10
        good += sum(sim >= want[i][-1] - 1e-5 for _, sim in best.values())
    assert good == 9000 if exact else good >= 0.9 * 9000


@pytest.mark.parametrize(("broadcast_blocks", "tasks"), [(10_000, 1), (0, 4)])
def test_rows_found_do_not_grow_with_the_cells_searched(spark, monkeypatch, broadcast_blocks, tasks):
    monkeypatch.setattr(neighbours, "BROADCAST_BLOCKS", broadcast_blocks)
    rng = np.random.default_rng(2)
    # 20 cells of 30 vectors, all near each other.
    blocks = [(4, cell, np.arange(cell * 30, cell * 30 + 30).tobytes(), v.tobytes())
              for cell, v in enumerate(v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(20, 30, 4)))]
    items = spark.createDataFrame(blocks, neighbours._BLOCK)
    near = spark.createDataFrame([(4, cell, list(range(20))) for cell in range(20)], "dims int, asking int, near array<int>")
    monkeypatch.setattr(neighbours, "SHELF_BLOCKS", 5)
    found = neighbours._found(items, items, near, 10).toPandas()
    assert len(found) <= 600 * 10 * tasks and found["vec_id"].nunique() == 600
    v = np.concatenate([np.frombuffer(b[3]).reshape(-1, 4) for b in blocks])
    sims = np.round(v @ v.T, 9)
    np.fill_diagonal(sims, -2)
    best = neighbours._compared(items, items, near, 10).toPandas().sort_values(["vec_id", "rnk"])
    assert np.allclose(best["sim"].to_numpy().reshape(600, 10), np.sort(sims, axis=1)[:, :-11:-1])


def test_unusable_vectors_and_few_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 1.0], None), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1),
            (7, [math.nan, 1.0], 1), (8, [math.inf, 1.0], 1), (9, [None, 1.0], 1), (10, [1.0], 1), (2**60 + 1, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, SCHEMAS["embeddings"])
    got = sorted(tuple(r) for r in neighbours.cosine_neighbours(df).collect())
    big = 2**60 + 1
    assert got == [(1, 1, 2, 1.0), (1, 2, big, 1.0), (1, 3, 3, 0.0), (2, 1, 1, 1.0), (2, 2, big, 1.0), (2, 3, 3, 0.0),
                   (3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, big, 0.0), (big, 1, 1, 1.0), (big, 2, 2, 1.0), (big, 3, 3, 0.0)]
    assert neighbours.cosine_neighbours(df.where("false")).collect() == []
