"""Hard negatives for training embeddings: rows of another label that come close.

Every anchor is compared with all rows, in blocks, but most scores need not be
computed.  Each vector is stored with its length and its angles to a few reference
directions.  By the triangle inequality two vectors are at least as far apart as their
angles to a reference differ, and at most as far as these add up to.  With the two
lengths that bounds their inner product from both sides, and only pairs whose bounds
reach the wanted window of scores are scored, exactly and in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import settled
from quarry.operators.ranking import top_k_per_group
from quarry.operators.size import broadcast_if_small

SCALE = 256  # steps per unit of a component
REFERENCES = 16
ITEM_ROWS, ANCHOR_ROWS = 2048, 256  # vectors per block
BROADCAST_BLOCKS = 256  # of anchors, about 32 MB at 64 components
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

_BLOCK = "dims int, ids binary, labels binary, vectors binary, lengths binary, angles binary, low binary, high binary"
_FOUND = "anchor_id long, slot int, vec_id long, score long"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of rows that have all three and only
    finite components.  Of rows with one ``vec_id`` the greatest stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
        .repartition(parts, "vec_id")
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )


def _reference_directions(rows: DataFrame) -> list[np.ndarray]:
    """A few of the vectors themselves, picked by hash; any directions are right."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    return [np.array(r["embedding"]) for r in picked]


def _angles(vectors: np.ndarray, lengths: np.ndarray, references: list[np.ndarray]) -> np.ndarray:
    """Angle of each vector to each reference, cut or filled with zeros to its size."""
    dims = vectors.shape[1]
    directions = np.zeros((len(references), dims))
    for direction, reference in zip(directions, references, strict=True):
        direction[: len(reference)] = reference[:dims]
    sizes = np.linalg.norm(directions, axis=1)
    directions = directions[sizes > 0] / sizes[sizes > 0, None]
    units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    return np.arccos(np.clip(units @ directions.T, -1, 1))


def _blocks(rows: DataFrame, references: list[np.ndarray], size: int) -> DataFrame:
    """``rows`` packed ``size`` vectors at a time.  Anchors may carry ``low`` and
    ``high``, arrays of the score windows they look for."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, alike in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(alike), size):
                    part = alike.iloc[at : at + size].sort_values("vec_id")
                    vectors = np.floor(SCALE * np.stack(part["embedding"]).astype(float).reshape(len(part), dims))
                    lengths = np.linalg.norm(vectors, axis=1)
                    arrays = [part["vec_id"], part["label"], vectors, lengths, _angles(vectors, lengths, references)]
                    arrays += [np.stack(part[c]) if c in part else np.empty(0) for c in ("low", "high")]
                    yield pd.DataFrame([[dims, *(np.ascontiguousarray(a).tobytes() for a in arrays)]], columns=names)

    names = [field.split()[0] for field in _BLOCK.split(", ")]
    return settled(rows.mapInPandas(pack, _BLOCK))


def _score_bounds(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that the inner products of two blocks cannot fall below or exceed."""
    nearest = np.zeros((len(a["ids"]), len(b["ids"])))
    farthest = np.full_like(nearest, np.pi)
    for x, y in zip(a["angles"].T, b["angles"].T, strict=True):
        both = x[:, None] + y
        np.maximum(nearest, np.abs(x[:, None] - y), out=nearest)
        np.minimum(farthest, np.minimum(both, 2 * np.pi - both), out=farthest)
    size = np.outer(a["lengths"], b["lengths"])
    # An arc cosine near 0 or 180 degrees is off by up to 1e-7; this covers it.
    spare = 1 + size * 1e-6
    return size * np.cos(np.maximum(farthest, nearest)) - spare, size * np.cos(nearest) + spare


def _scores(a: dict, b: dict, columns: np.ndarray) -> np.ndarray:
    """Integer inner products of ``a`` with some vectors of ``b``."""
    others = b["vectors"][columns]
    if a["lengths"].max() * b["lengths"].max() < 2**52:
        return (a["vectors"] @ others.T).astype(np.int64)  # exact in doubles
    left, right = ([[int(x) for x in row] for row in m] for m in (a["vectors"], others))
    products = [[min(max(sum(map(int.__mul__, x, y)), LEAST), MOST) for y in right] for x in left]
    return np.array(products, dtype=np.int64).reshape(len(left), len(right))


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of each anchor and slot, by score, then ``vec_id``."""
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 1], found[:, 0]))]
    begins = np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1)]
    place = np.arange(len(found)) - np.maximum.accumulate(np.where(begins, np.arange(len(found)), 0))
    return found[place < k]


def _read(row: dict, side: str) -> dict:
    """The arrays of a block."""
    ids = np.frombuffer(row[f"{side}ids"], dtype=np.int64)
    block = {"ids": ids, "labels": np.frombuffer(row[f"{side}labels"], dtype=np.int64)}
    for name in ("vectors", "angles", "lengths"):
        block[name] = np.frombuffer(row[f"{side}{name}"]).reshape(len(ids), -1)
    block["lengths"] = block["lengths"].ravel()
    for name in ("low", "high"):
        block[name] = np.frombuffer(row[f"{side}{name}"], dtype=np.int64).reshape(len(ids), -1) if row[f"{side}{name}"] else None
    return block


def _best_scores(anchors: DataFrame, items: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For every anchor and score window, the ``k`` best rows of the same label or of
    others: ``anchor_id``, ``slot`` (number of the window), ``vec_id``, ``score``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, 4), dtype=np.int64)
        least: dict[int, np.ndarray] = {}  # by anchor: score that a row must reach, per window
        for batch in batches:
            for row in batch.to_dict("records"):
                a, b = _read(row, "a_"), _read(row, "")
                low = a["low"] if a["low"] is not None else np.full((len(a["ids"]), 1), LEAST)
                high = a["high"] if a["high"] is not None else np.full((len(a["ids"]), 1), MOST)
                low = np.maximum(low, np.stack([least.get(i, x) for i, x in zip(a["ids"].tolist(), low, strict=True)]))
                wanted = (a["labels"][:, None] == b["labels"]) == same_label
                wanted &= a["ids"][:, None] != b["ids"]
                lowest, highest = _score_bounds(a, b)
                near = [wanted & (highest >= lo[:, None]) & (lowest <= hi[:, None]) for lo, hi in zip(low.T, high.T)]
                columns = np.flatnonzero(np.any([n.any(axis=0) for n in near], axis=0))
                if not len(columns):
                    continue
                scores = _scores(a, b, columns)
                new = [held]
                for slot, (lo, hi, pairs) in enumerate(zip(low.T, high.T, near)):
                    hit = pairs[:, columns] & (scores >= lo[:, None]) & (scores <= hi[:, None])
                    if len(columns) > k:
                        ranked = np.where(hit, scores, LEAST)
                        hit &= scores >= np.partition(ranked, -k, axis=1)[:, -k, None]
                    x, y = np.nonzero(hit)
                    new.append(np.stack([a["ids"][x], np.full(len(x), slot), b["ids"][columns[y]], scores[x, y]], axis=1))
                held = _first(np.concatenate(new), k)
                least |= _thresholds(held, a["ids"], low, k)
        yield pd.DataFrame(held, columns=["anchor_id", "slot", "vec_id", "score"])

    n_blocks = anchors.count()
    left = broadcast_if_small(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]), n_blocks, BROADCAST_BLOCKS)
    # The anchors are a stated set of queries; all rows answer them, block by block.
    pairs = items.join(left, F.col("dims") == F.col("a_dims"))
    best = pairs.mapInPandas(search, _FOUND)
    return top_k_per_group(best, ["anchor_id", "slot"], [F.desc("score"), F.asc("vec_id")], k, "rank")


def _thresholds(held: np.ndarray, ids: np.ndarray, low: np.ndarray, k: int) -> dict[int, np.ndarray]:
    """Scores that further rows must reach for the anchors ``ids``: those of the k-th
    row found, where there are so many."""
    ends = np.flatnonzero(np.r_[(np.diff(held[:, :2], axis=0) != 0).any(axis=1), True]) if len(held) else []
    reached = {(held[e, 0], held[e, 1]): held[e, 3] for e in ends if e >= k - 1 and (held[e - k + 1, :2] == held[e, :2]).all()}
    return {
        i: np.array([max(x, reached.get((i, slot), LEAST)) for slot, x in enumerate(row)])
        for i, row in zip(ids.tolist(), low.tolist(), strict=True)
    }


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id`` or ``label``.  Components count in steps of 1/256, rounded
    down, and a score is the inner product in these steps.  An anchor's positives are
    the ``positives`` best rows of its label.  The negatives of a positive are the
    ``negatives`` best rows of other labels that score between ``low_percent`` and
    ``high_percent`` of it.  Higher scores come first, then smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null ``vec_id``, label,
    vector or component, or one that is not finite, take no part; only vectors of one
    length are compared; scores that no long can hold count as the nearest one.
    """
    rows = settled(usable_vectors(embeddings))
    references = _reference_directions(rows)
    items = _blocks(rows, references, ITEM_ROWS)
    anchors = rows.where(is_anchor)

    def gathered(chosen: DataFrame) -> DataFrame:
        # Fewer, fuller blocks than one per task of the whole table.
        return _blocks(chosen.repartition(max(1, ceil(chosen.count() / ANCHOR_ROWS))), references, ANCHOR_ROWS)

    best = settled(_best_scores(gathered(anchors), items, True, positives))
    score = F.col("score").cast("decimal(38,0)")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "rank",
                    F.ceil(score * low_percent / 100).cast("bigint").alias("low"),
                    F.floor(score * high_percent / 100).cast("bigint").alias("high"),
                )
            )
        ).alias("w")
    )

    def filled(name: str, empty: int) -> Column:
        # A window for each possible positive; those of missing ones hold no score.
        return F.concat(f"w.{name}", F.array_repeat(F.lit(empty).cast("bigint"), F.lit(positives) - F.size("w")))

    seeking = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "embedding", filled("low", MOST).alias("low"), filled("high", LEAST).alias("high")
    )
    found = _best_scores(gathered(seeking), items, False, negatives)
    return (
        found.select("anchor_id", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "slot")
        .join(
            best.select(
                "anchor_id",
                (F.col("rank") - 1).alias("slot"),
                F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score"),
            ),
            ["anchor_id", "slot"],
        )
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
