"""Finding and collapsing stretches of words that repeat over and over.

A stretch repeats with period q when words q apart are identical: its words lie on
one diagonal of the text compared with itself.  The text is read once from left to
right; where a word's last earlier occurrence is as far back as the one of the word
before, the match on that diagonal grows, otherwise the diagonal ends and, when long
enough, is a run.

Common words occur at many distances, and following all of them would take time in
the square of the text.  Only the latest earlier occurrence is followed, and for
periods over one word the units compared are runs of 2, 4, 8, ... words: a unit no
shorter than the period occurs last exactly one period ago.  Units that occur once in
a text are left out of the longer ones, so ordinary prose is done after a few steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.simhash_dedup import _word_slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
GROUP_WORDS = 1 << 20  # words of short texts searched in one go

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ended_diagonals(at: np.ndarray, lag: np.ndarray, unit: int) -> np.ndarray:
    """Stretches of neighbouring units with one lag, as rows of start, length and
    period in words."""
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    first, last = np.r_[0, cuts + 1], np.r_[cuts, len(at) - 1]
    start = at[first] - lag[first]
    return np.stack([start, at[last] + unit - start, lag[first]], axis=1)


def find_runs(
    words: np.ndarray, texts: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
) -> np.ndarray:
    """All runs among ``words``, numbers that stand for words, where ``texts`` holds
    the number of each word's text in ascending order.

    A run is a stretch within one text with smallest period q, as long as possible, of
    at least ``least_words`` words and ``least_repeats`` periods.  Returns rows of
    start, length and period, ordered by start, then period.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = [np.empty((0, 3), dtype=np.int64)]
    at, names, unit = np.arange(len(words)), np.asarray(words, dtype=np.int64), 1
    while len(at) > 1:
        order = np.argsort(names, kind="stable")
        ranked, places = names[order], at[order]
        again = (ranked[1:] == ranked[:-1]) & (texts[places[1:]] == texts[places[:-1]])
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[1:]] = np.where(again, np.diff(places), 0)
        near = (lag > unit // 2) & (lag <= unit)
        if near.any():
            runs = _ended_diagonals(at[near], lag[near], unit)
            found.append(runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])])
        # Units twice as long, from two neighbouring ones that both occur again.
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[1:]] = again
        repeated[order[:-1]] |= again
        number = np.zeros(len(at), dtype=np.int64)
        number[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
        at, number = at[repeated], number[repeated]
        after = np.searchsorted(at, at + unit)
        whole = after < len(at)
        whole[whole] = at[after[whole]] == at[whole] + unit
        whole[whole] = texts[at[whole]] == texts[at[after[whole]]]
        names = number[whole] * (len(words) + 1) + number[after[whole]]
        at, unit = at[whole], unit * 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: bytes, dropped: np.ndarray) -> str:
    """The words of ``data`` that are not ``dropped``, joined by single spaces."""
    kept, at = [], 0
    for words in _word_slices(data):
        gone = dropped[at : at + len(words)]
        at += len(words)
        if gone.any():
            words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
        if words:
            kept.append(b" ".join(words))
    return b" ".join(kept).decode("utf-8")


def _searched(texts: list[bytes], least_words: int, least_repeats: int) -> tuple[list[np.ndarray], list[str]]:
    """Runs and collapsed form of each text."""
    number = defaultdict(count().__next__)
    parts, sizes = [], []
    for data in texts:
        of_text = [np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in _word_slices(data)]
        sizes.append(sum(map(len, of_text)))
        parts += of_text
    words = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    begins = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least_words, least_repeats)
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(depth) > 0
    split = np.searchsorted(runs[:, 0], begins)
    of_texts = [runs[a:b] - [begin, 0, 0] for a, b, begin in zip(split, split[1:], begins, strict=False)]
    return of_texts, [_collapsed(t, dropped[a:b]) for t, a, b in zip(texts, begins, begins[1:], strict=False)]


def repeated_stretches(
    documents: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
) -> DataFrame:
    """Runs of every document and its text without the repeats.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    what stands between ASCII white space, numbered from 0.  Returns, per row:
    ``doc_id``; ``runs``, an array of ``start``, ``length`` and ``period`` in words,
    ordered by start, then period; and ``collapsed``, the words joined by single
    spaces without those that lie in a run after its first period.  A null text and
    one without words have no runs and collapse to an empty text.  Every row is
    answered by itself, also repeated ones and those without a ``doc_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                held.append((text.as_py() or "").encode("utf-8"))
                size += len(held[-1])
                if size >= GROUP_WORDS * 6 or row == batch.num_rows:
                    runs, collapsed = _searched(held, least_words, least_repeats)
                    columns = np.concatenate(runs).T
                    nested = pa.ListArray.from_arrays(
                        pa.array(np.r_[0, np.cumsum([len(r) for r in runs])], pa.int32()),
                        pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(RUN)),
                    )
                    ids = batch.column(0).slice(begin, len(held))
                    yield pa.RecordBatch.from_arrays([ids, nested, pa.array(collapsed)], ["doc_id", "runs", "collapsed"])
                    begin, held, size = row, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def stretch_report(found: DataFrame) -> DataFrame:
    """Digest of ``repeated_stretches``: number of runs, the longest one (of equal ones
    the first, then the one with the shortest period) with its length in thousandths of
    its period, and SHA-256 sums of the list of runs and of the collapsed text."""
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")),
        )
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
