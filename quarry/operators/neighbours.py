"""Nearest vectors by cosine, through coarse cells and exact similarities.

Vectors are dealt to cells around centres learned from a bounded sample.  A vector is
compared with all vectors of the cells nearest to its own, in blocks, so the
similarities returned are exact and only their choice is approximate.  How many cells
must be looked into depends on the data; it is measured on a sample of vectors whose
true neighbours are found by comparing them with every row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_per_group
from quarry.operators.size import broadcast_if_small
from quarry.session import checkpoint_root

CELL_ROWS = 2048  # vectors in an average cell, and at most in a block
MOST_CELLS = 2048
SAMPLE_ROWS = 16_384  # from which the centres are learned
PROBED_ROWS = 256  # whose true neighbours are found to measure recall
BROADCAST_BLOCKS = 256  # about 128 MB at 64 components
SHELF_BLOCKS = 32  # blocks compared with as many others in one task

_BLOCK = "dims int, cell int, ids binary, units binary"
_FOUND = "vec_id long, other_id long, sim double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors with only finite components, not all of
    them zero."""
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(fit & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")


def _units(embeddings: pd.Series) -> np.ndarray:
    """Vectors of one size, each scaled to length one."""
    rows = np.stack(embeddings).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no square gets out of range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Centres of ``n_cells`` cells by spherical k-means."""
    centres = sample[np.linspace(0, len(sample) - 1, n_cells).astype(int)]
    for _ in range(8):
        cell = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _blocks(rows: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Vectors packed by cell."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, alike in batch.groupby(batch["embedding"].map(len)):
                cell = (_units(alike["embedding"]) @ centres[dims].T).argmax(axis=1)
                yield alike.assign(dims=dims, cell=cell)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (dims, cell), alike in batch.groupby(["dims", "cell"]):
                for at in range(0, len(alike), CELL_ROWS):
                    part = alike.iloc[at : at + CELL_ROWS]
                    row = [dims, cell, part["vec_id"].to_numpy(np.int64).tobytes(), _units(part["embedding"]).tobytes()]
                    yield pd.DataFrame([row], columns=["dims", "cell", "ids", "units"])

    kind = rows.schema["embedding"].dataType.simpleString()
    dealt = rows.mapInPandas(place, f"vec_id long, embedding {kind}, dims int, cell int")
    # By range, so that a cell with very many vectors is spread over several tasks.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartitionByRange(parts, "dims", "cell", "vec_id").sortWithinPartitions("dims", "cell")
    return dealt.mapInPandas(pack, _BLOCK).checkpoint()


def _near_cells(items: DataFrame, centres: dict[int, np.ndarray], probes: dict[int, int], k: int) -> DataFrame:
    """For each ``asking`` cell the cells to look into: the nearest ``probes``, and more
    where these hold no more than ``k`` vectors."""
    sizes = {dims: np.zeros(len(of_cells), dtype=np.int64) for dims, of_cells in centres.items()}
    for row in items.groupBy("dims", "cell").agg(F.sum(F.octet_length("ids")).alias("n")).collect():
        sizes[row["dims"]][row["cell"]] = row["n"] // 8
    rows = []
    for dims, of_cells in centres.items():
        order = np.argsort(-(of_cells @ of_cells.T), axis=1, kind="stable")
        enough = (np.cumsum(sizes[dims][order], axis=1) <= k).sum(axis=1) + 1
        rows += [(dims, cell, near[: max(probes[dims], n)].tolist()) for cell, (near, n) in enumerate(zip(order, enough))]
    return items.sparkSession.createDataFrame(rows, "dims int, asking int, near array<int>")


class _Best:
    """The ``k`` most similar rows of each vector of one block, among the blocks seen."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, k: int):
        self.ids, self.units, self.k = ids, units, k
        self.row, self.other, self.sim = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -1.0)  # similarity of the last of k rows

    def compare(self, others: np.ndarray, items: np.ndarray) -> None:
        # Rounded, so that equal vectors tie whatever the order of summing.
        sims = np.round(np.clip(self.units @ items.T, -1, 1), 12)
        sims[self.ids[:, None] == others] = -2
        least = self.least
        if len(others) > self.k and least.min() <= -1:
            least = np.maximum(least, np.partition(sims, -self.k, axis=1)[:, -self.k])
        x, y = np.nonzero(sims >= least[:, None])
        row, other, sim = np.r_[self.row, x], np.r_[self.other, others[y]], np.r_[self.sim, sims[x, y]]
        order = np.lexsort((other, -sim, row))
        row, other, sim = row[order], other[order], sim[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.least[row[place == self.k - 1]] = sim[place == self.k - 1]
        self.row, self.other, self.sim = (c[place < self.k] for c in (row, other, sim))

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"vec_id": self.ids[self.row], "other_id": self.other, "sim": self.sim})


def _vectors(ids: bytes, units: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, dtype=np.int64), np.frombuffer(units).reshape(-1, dims)


def _search_joined(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Best rows from pairs of blocks; pairs of one asking block that follow each other
    give one result."""
    asking, best = None, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.q_ids != asking:
                if best:
                    yield best.frame()
                asking, best = row.q_ids, _Best(*_vectors(row.q_ids, row.q_units, row.dims), k)
            best.compare(*_vectors(row.ids, row.units, row.dims))
    if best:
        yield best.frame()


def _found(queries: DataFrame, items: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The best rows of ``items`` for each vector of ``queries`` among the cells near its
    own, a few times ``k`` where the blocks are searched in several tasks."""
    asked = queries.select(
        "dims", F.col("cell").alias("asking"), F.col("ids").alias("q_ids"), F.col("units").alias("q_units")
    ).join(F.broadcast(near), ["dims", "asking"])
    n_blocks = items.count()
    shelves = math.ceil(n_blocks / SHELF_BLOCKS)
    if n_blocks <= BROADCAST_BLOCKS or (near.agg(F.max(F.size("near"))).first()[0] or 0) < shelves:
        pairs = asked.withColumn("cell", F.explode("near")).drop("near", "asking")
        pairs = pairs.join(broadcast_if_small(items, n_blocks, BROADCAST_BLOCKS), ["dims", "cell"])
        return pairs.mapInPandas(lambda batches: _search_joined(batches, k), _FOUND)

    # Most cells are near: every shelf of asking blocks meets every shelf of blocks, so
    # that a block moves once for each shelf and not once for each cell.
    def shelf(ids: str, count: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(asking: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"vec_id": [], "other_id": [], "sim": []})]
        for q in asking.itertuples(index=False):
            best, cells = _Best(*_vectors(q.q_ids, q.q_units, q.dims), k), set(q.near)
            for row in blocks.itertuples(index=False):
                if row.cell in cells:
                    best.compare(*_vectors(row.ids, row.units, q.dims))
            found.append(best.frame())
        return pd.concat(found[1:] or found)

    asking_shelves = max(1, math.ceil(queries.count() / SHELF_BLOCKS))
    left = asked.select("*", shelf("q_ids", asking_shelves).alias("x"), every(shelves).alias("y"))
    right = items.withColumnRenamed("dims", "size").select("*", shelf("ids", shelves).alias("y"), every(asking_shelves).alias("x"))
    return left.groupBy("dims", "x", "y").cogroup(right.groupBy("size", "x", "y")).applyInPandas(search, _FOUND)


def _compared(queries: DataFrame, items: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar rows of ``items`` of each vector of ``queries`` among the
    cells near its own."""
    return top_k_per_group(_found(queries, items, near, k), ["vec_id"], [F.desc("sim"), F.asc("other_id")], k)


def cosine_neighbours(vectors: DataFrame, k: int = 10, recall: float = 0.95, exact: bool = False) -> DataFrame:
    """The ``k`` rows most similar to each row by cosine: ``vec_id``, ``rnk``,
    ``other_id`` and ``sim``.

    ``vectors`` needs ``vec_id``, unique, and ``embedding``.  Rows without a usable
    vector are left out, and only vectors of one length are compared.  At least
    ``recall`` of a sample's true neighbours are found, all of them with ``exact``.
    Where vectors have no structure, nearly every cell must be searched for that.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable_vectors(vectors)
    centres, probes = {}, {}
    for dims, n in rows.groupBy(F.size("embedding")).count().collect():
        n_cells = max(1, min(MOST_CELLS, n // CELL_ROWS))
        alike = rows.where(F.size("embedding") == dims)
        sample = alike.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS if n_cells > 1 else 1).toPandas()
        centres[dims], probes[dims] = _centres(_units(sample["embedding"]), n_cells), n_cells
    items = _blocks(rows, centres)
    near = _near_cells(items, centres, probes, k)
    if not exact and any(n > 1 for n in probes.values()):
        probes = _probes_needed(rows, items, near, centres, probes, k, recall)
        near = _near_cells(items, centres, probes, k)
    return _compared(items, items, near, k).select("vec_id", F.col("rnk").cast("int"), "other_id", "sim")


def _probes_needed(
    rows: DataFrame,
    items: DataFrame,
    near: DataFrame,
    centres: dict[int, np.ndarray],
    probes: dict[int, int],
    k: int,
    recall: float,
) -> dict[int, int]:
    """Per size of vectors, in how many cells a sample's true neighbours lie."""
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(PROBED_ROWS)
    true = _compared(_blocks(sample, centres), items, near, k).select("vec_id", "other_id").toPandas()
    wanted = rows.sparkSession.createDataFrame(pd.DataFrame({"vec_id": pd.unique(true.to_numpy().ravel())}), "vec_id long")
    vectors = rows.join(F.broadcast(wanted), "vec_id").toPandas().set_index("vec_id")["embedding"]
    needed = {}
    for dims, of_cells in centres.items():
        of_size = true[true["vec_id"].map(vectors).map(len) == dims]
        if of_size.empty:
            needed[dims] = probes[dims]
            continue
        own, others = ((_units(of_size[c].map(vectors)) @ of_cells.T).argmax(axis=1) for c in ("vec_id", "other_id"))
        rank = np.argsort(np.argsort(-(of_cells @ of_cells.T), axis=1, kind="stable"), axis=1)
        needed[dims] = int(np.quantile(rank[own, others], recall, method="higher")) + 1
    return needed
