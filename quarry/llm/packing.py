"""Packing tokenized documents into as few fixed-size sequences as possible.

Lengths are whole numbers up to the sequence size, so a histogram with one row
per length describes any corpus.  The plan is made from that histogram alone, by
linear grouping: long pieces are rounded up within groups of equal cardinality,
the best mix of configurations of those few sizes is found by column generation,
the actual lengths are put back, and best fit places what is left.  Rounding leaves
gaps, so sequences with more than a little room are broken up again for best fit; how
much is too much is tried out.  The plan assigns ranks within a length, not pieces;
Spark then ranks the pieces and looks up their places, so no piece passes through the
driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus, settled
from quarry.llm.tokens import default_tokenizer, shared_encoder, tokenizer_text

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_COUNTS = (24, 64)  # numbers of rounded sizes tried; the better plan is used
SMALL_SHARE = 8  # pieces of at most 1/8 of a sequence are left to best fit
# Most room that a planned sequence may have to stay; -1 leaves all to best fit.
SPARE_TOKENS = (-1, 0, 2, 8, 32, 128, 512)
ROWS_PER_RANK_BLOCK = 50_000


@dataclass
class Run:
    """``count`` alike sequences of pieces of the same ``lengths``, numbered from
    ``first``.  Each slot is a length and the rank of the first sequence's piece; ranks
    go up by one per sequence."""

    count: int
    free: int
    lengths: list[int] = field(default_factory=list)
    first: int = 0
    slots: list[tuple[int, int]] = field(default_factory=list)

    def split(self, count: int) -> Run:
        """Cut off and return the sequences after the first ``count``."""
        rest = replace(self, count=self.count - count, lengths=[*self.lengths])
        self.count = count
        return rest

    def add(self, length: int) -> None:
        """Put a piece of ``length`` into each sequence."""
        self.lengths.append(length)
        self.free -= length


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of sizes that fits, by a knapsack over item counts."""
    most = capacity // int(sizes.min())
    value = np.zeros(capacity + 1)
    choices = []
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(most):
        gains = np.where(room >= 0, value[np.maximum(room, 0)] + worth, -1.0)
        choice = gains.argmax(axis=1)
        best = gains[np.arange(capacity + 1), choice]
        choices.append(np.where(best > value + 1e-12, choice, -1))
        value = np.maximum(value, best)
    pattern, left = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[left] >= 0:
            pattern[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return float(pattern @ worth), pattern


def configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of ``sizes`` and how many whole sequences to fill with each, from
    the linear relaxation of the cutting-stock problem rounded down."""
    sizes_, counts_ = np.array(sizes), np.array(counts, dtype=float)
    basis = np.diag((capacity // sizes_).astype(float))
    for _ in range(60 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes_, worth, capacity)
        if value <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, np.c_[counts_, pattern]).T
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratios.argmin()] = pattern
    amounts = np.linalg.solve(basis, counts_)
    return [(basis[:, i], int(amounts[i] + 1e-6)) for i in range(len(sizes)) if amounts[i] >= 1 - 1e-6]


def _grouped(lengths: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths from long to short in groups of about equal cardinality."""
    total, taken, out = sum(lengths.values()), 0, [[]]
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            room = -(-total * len(out) // groups) - taken
            step = min(left, room)
            out[-1].append((length, step))
            taken, left = taken + step, left - step
            if step == room:
                out.append([])
    return [g for g in out if g]


def _configured(large: dict[int, int], capacity: int, groups: int) -> list[Run]:
    """Runs from the best mix of configurations of rounded lengths, with the actual
    lengths in the place of the rounded ones.  Some pieces are left over."""
    merged: dict[int, list[tuple[int, int]]] = {}
    for part in _grouped(large, groups):  # groups cut from one length have one size
        merged.setdefault(part[0][0], []).extend(part)
    queues = [part[::-1] for part in merged.values()]
    counts = [sum(n for _, n in q) for q in queues]
    runs: list[Run] = []
    for pattern, sequences in configurations(list(merged), counts, capacity):
        slots = [g for g, n in enumerate(pattern) for _ in range(round(n))]
        sequences = min([sequences, *(counts[g] // round(pattern[g]) for g in set(slots))])
        new = [Run(sequences, capacity)] if sequences else []
        for g in slots:
            counts[g] -= sequences
            done = []
            while new:
                run = new.pop()
                length, left = queues[g].pop()
                if left > run.count:
                    queues[g].append((length, left - run.count))
                elif left < run.count:
                    new.append(run.split(left))
                run.add(length)
                done.append(run)
            new = done[::-1]
        runs += new
    return runs


def _best_fit(histogram: dict[int, int], runs: list[Run], capacity: int) -> list[Run]:
    """``runs`` and as many more as it takes to hold every piece, the longest first and
    each where the least room remains."""
    left_over = dict(histogram)
    by_room: dict[int, list[Run]] = {}
    for run in runs:
        by_room.setdefault(run.free, []).append(replace(run, lengths=[*run.lengths]))
        for length in run.lengths:
            left_over[length] -= run.count
    for length in sorted(left_over, reverse=True):
        left = left_over[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if by_room.get(r)), None)
            run = by_room[room].pop() if room else Run(-(-left // (capacity // length)), capacity)
            if run.count > left:
                by_room.setdefault(run.free, []).append(run.split(left))
            run.add(length)
            left -= run.count
            by_room.setdefault(run.free, []).append(run)
    return [run for group in by_room.values() for run in group if run.lengths]


def best_plan(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Runs of sequences that hold every piece of the ``histogram`` (length to number of
    pieces) once: the plan with the fewest sequences of those tried, best fit alone among
    them.  Size and time depend on the capacity only."""
    large = {x: n for x, n in histogram.items() if x * SMALL_SHARE > capacity and n}
    plans = [_configured(large, capacity, groups) for groups in GROUP_COUNTS] if large else [[]]
    tried = (
        _best_fit(histogram, [run for run in plan if run.free <= spare], capacity)
        for plan in plans
        for spare in SPARE_TOKENS
    )
    runs = min(tried, key=lambda runs: sum(r.count for r in runs))
    total, used = 0, dict.fromkeys(histogram, 0)
    for run in runs:
        run.first, total = total, total + run.count
        run.slots = []
        for length in run.lengths:
            run.slots.append((length, used[length]))
            used[length] += run.count
    return runs


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with id 0 and cut what is too long.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers).  All pieces of a document but
    the first are full.  A null or empty text is the end id alone.
    """
    definition = tokenizer_text(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                cut = ((len(ids) // 4 - 1) % capacity + 1) * 4
                bounds = [0, *range(cut, len(ids) + 1, capacity * 4)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((at, piece, a // 4, (b - a) // 4, zlib.crc32(memoryview(ids)[a:b])))
            at, piece, *numbers = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns are kept.  Sequences have no gaps and no piece is left out; equal or
    repeated rows are packed as separate pieces.
    """
    pieces = settled(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    places = []
    for run in best_plan(histogram, capacity) if histogram else []:
        offset = 0
        for length, rank in run.slots:
            places.append((length, rank, run.first, offset))
            offset += length
    places.sort()
    lengths, ranks, firsts, offsets = (np.array(x, dtype=np.int64) for x in zip(*places, strict=True)) if places else [np.zeros(0, np.int64)] * 4
    bounds = {int(x): (int(np.searchsorted(lengths, x)), int(np.searchsorted(lengths, x, "right"))) for x in set(lengths)}

    # Rank within a length: numbered per block of rows, plus the blocks before.
    blocks = sum(histogram.values()) // ROWS_PER_RANK_BLOCK + 1
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = (
        blocked.groupBy("length", "_block")
        .count()
        .select(
            "length",
            "_block",
            (F.sum("count").over(Window.partitionBy("length").orderBy("_block")) - F.col("count")).alias("_before"),
        )
    )
    order = Window.partitionBy("length", "_block").orderBy(*pieces.columns)
    ranked = blocked.withColumn("_nth", F.row_number().over(order)).join(before, ["length", "_block"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_nth") - 1).alias("_rank"))

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, rank = batch.columns
            at = np.zeros(len(rank), dtype=np.int64)
            length, rank = batch.column("length").to_numpy(), rank.to_numpy()
            for value in np.unique(length):
                a, b = bounds[int(value)]
                rows = length == value
                at[rows] = a + np.searchsorted(ranks[a:b], rank[rows], "right") - 1
            columns += [pa.array(firsts[at] + rank - ranks[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack ``documents``; one row per piece."""
    return pack(token_pieces(documents, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"), default_tokenizer())
