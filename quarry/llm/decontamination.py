"""Finding benchmark passages, also slightly edited ones, in documents.

By the q-gram lemma a passage of m characters that appears with at most k edits
shares at least ``m + 1 - q - k * q`` of its q-grams with the document, all on
neighbouring diagonals.  Shared q-grams are counted in overlapping diagonal bands;
only regions that reach the bound are aligned, within the band, and kept when the
edits are within the budget.  No passage within the budget is missed.  Short passages
are searched without edits, as whole words.

Case, white space and ASCII punctuation are ignored on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import map_frames, read_corpus

GRAM = 8  # characters; eight bytes are one machine word
MAX_EDIT_SHARE = 0.1
SHORTEST = 24  # letters and digits; shorter passages with edits would match by chance
INDEX_BYTES = 4_000_000  # passages compared in one pass over the documents
_WINDOW = 1 << 22
_FILTER_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

_KEPT = np.zeros(256, dtype=bool)
_KEPT[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def squeezed(text: str) -> np.ndarray:
    """UTF-8 bytes of the lower-cased text without white space and ASCII
    punctuation."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    return raw[_KEPT[raw]]


# Scripts written without spaces, where a passage may start and end anywhere.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def spaced(text: str) -> str:
    """The lower-cased text with one space for every run of white space and ASCII
    punctuation, and one at either end."""
    return re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", f" {text.lower()} ")


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of ``GRAM`` bytes as one integer."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", data.tobytes(), strides=(1,)).copy()


def banded_edits(passage: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into some part of ``region``, and where
    that part ends.  The region is the band: it is longer than the passage by
    the diagonals worth trying, and only those are filled in."""
    width = len(region) - len(passage) + 1
    steps = np.arange(width)
    edits = np.zeros(width, dtype=np.int64)  # by diagonal: the start is free
    for row, letter in enumerate(passage):
        same = edits + (region[row : row + width] != letter)
        skipped = np.r_[edits[1:] + 1, len(passage) + 1]
        best = np.minimum(same, skipped)
        edits = np.minimum.accumulate(best - steps) + steps
    return int(edits.min()), int(edits.argmin()) + len(passage)


class PassageIndex:
    """The q-grams of a bounded set of passages."""

    def __init__(self, ids: list, texts: list[str], max_edit_share: float = MAX_EDIT_SHARE):
        known = [(i, squeezed(t), t) for i, t in zip(ids, texts, strict=True)]
        # Short passages are numbered after the others.
        known = sorted((k for k in known if len(k[1])), key=lambda k: len(k[1]) < SHORTEST)
        self.ids = [i for i, _, _ in known]
        self.passages = [p for _, p, _ in known]
        sizes = np.array([len(p) for p in self.passages if len(p) >= SHORTEST], dtype=np.int64)
        self.short: ahocorasick.Automaton | None = None
        needles: dict[str, list[int]] = {}
        for number, (_, _, text) in enumerate(known[len(sizes) :], len(sizes)):
            words = spaced(text)
            needles.setdefault(words.strip() if _UNSPACED.search(words) else words, []).append(number)
        if needles:
            self.short = ahocorasick.Automaton()
            for needle, numbers in needles.items():
                self.short.add_word(needle, numbers)
            self.short.make_automaton()
        # The bound must ask for one shared q-gram at least.
        self.budget = np.minimum((sizes * max_edit_share).astype(np.int64), (sizes - GRAM) // GRAM)
        self.bound = sizes + 1 - GRAM - self.budget * GRAM
        self.longest = int(sizes.max(initial=0))
        grams = [_grams(p) for p in self.passages[: len(sizes)]] or [np.zeros(0, "<u8")]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.owner, self.offset = owner[order].astype(np.int32), offset[order].astype(np.int32)
        self.grams, first, many = np.unique(every[order], return_index=True, return_counts=True)
        self.first, self.many = first.astype(np.int32), many.astype(np.int32)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX) >> np.uint64(64 - _FILTER_BITS)

    def _regions(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passage and first diagonal of every band that reaches its bound."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        if not len(at) or not len(self.grams):
            return
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[found] == grams[at]
        at, found = at[real], found[real]
        many = self.many[found].astype(np.int64)
        total = int(many.sum())
        if total < int(self.bound.min()):
            return
        within = np.arange(total) - np.repeat(np.cumsum(many) - many, many)
        posting = np.repeat(self.first[found], many) + within
        passage = self.owner[posting].astype(np.int64)
        diagonal = np.repeat(at, many) - self.offset[posting] + self.longest
        step = self.budget[passage] + 1
        band = diagonal // step + 1
        # Bands are two steps wide and overlap by one.
        keys, counts = np.unique(np.concatenate([passage << 40 | band, passage << 40 | (band - 1)]), return_counts=True)
        passages = keys >> 40
        for key, number in zip(keys[counts >= self.bound[passages]], passages[counts >= self.bound[passages]], strict=True):
            band = int(key - (number << 40))
            yield int(number), (band - 1) * int(self.budget[number] + 1) - self.longest

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """Passage number, fewest edits and end (in letters and digits) of every
        passage in ``text`` that is within its budget."""
        data = squeezed(text)
        best: dict[int, tuple[int, int]] = {}
        if self.short:
            words = spaced(text)
            for last, numbers in self.short.iter(words):
                if numbers[0] not in best:
                    best |= dict.fromkeys(numbers, (0, len(squeezed(words[: last + 1]))))
        overlap = 2 * self.longest + GRAM
        for start in range(0, max(1, len(data) - overlap), _WINDOW):
            part = data[start : start + _WINDOW + overlap]
            for number, diagonal in self._regions(part):
                passage, budget = self.passages[number], int(self.budget[number])
                # The band and the budget on either side, also past the text's ends.
                low, high = diagonal - budget, diagonal + 3 * budget + 2 + len(passage)
                region = np.zeros(high - low, dtype=np.uint8)
                inside = part[max(0, low) : high]
                region[max(0, -low) : max(0, -low) + len(inside)] = inside
                exact = region.tobytes().find(passage.tobytes())
                edits, end = (0, exact + len(passage)) if exact >= 0 else banded_edits(passage, region)
                if edits <= budget:
                    best[number] = min(best.get(number, (edits, start + low + end)), (edits, start + low + end))
        return [(number, edits, end) for number, (edits, end) in best.items()]


def _indexes(benchmark: DataFrame, max_edit_share: float) -> Iterator[PassageIndex]:
    """Indexes of at most about ``INDEX_BYTES`` of passages each, together all."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // INDEX_BYTES) + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield PassageIndex([r["item_id"] for r in rows], [r["text"] for r in rows], max_edit_share)


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """Benchmark passages found in documents.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document row and
    passage it holds: ``doc_id``, ``item_id``, ``edits``, ``similarity`` (one less
    the share of edits) and ``ends_at``, the letters and digits before the end of
    the best match, counted in UTF-8 bytes.  Clean documents have no row.  Null
    texts hold nothing, and passages without a letter or digit are not looked for.
    Those with fewer than ``SHORTEST`` are found where their words stand unchanged and
    consecutively.  A benchmark too large for one index is compared in several passes.
    """
    kinds = (documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType)
    schema = "doc_id {}, item_id {}, edits int, similarity double, ends_at long".format(*(k.simpleString() for k in kinds))
    names = ["doc_id", "item_id", "edits", "similarity", "ends_at"]
    found = None
    for index in _indexes(benchmark.select("item_id", "text").where("text is not null"), max_edit_share):

        def run(batches: Iterator[pd.DataFrame], index: PassageIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, index.ids[number], edits, 1 - edits / len(index.passages[number]), end)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for number, edits, end in index.search(text)
                ]
                yield pd.DataFrame(rows, columns=names, dtype=object)

        part = map_frames(documents.select("doc_id", "text").where("text is not null"), run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE) -> DataFrame:
    """``documents`` without those that hold a benchmark passage, all columns
    unchanged.  Each row is dropped where it is searched."""
    schema = documents.schema
    for index in _indexes(benchmark.select("item_id", "text").where("text is not null"), max_edit_share):

        def run(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not (text.is_valid and index.search(text.as_py())) for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(run, schema)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` found in ``documents``."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
