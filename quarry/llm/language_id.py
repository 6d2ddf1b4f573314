"""Language identification by comparing ranked n-gram profiles.

A language's profile is its most frequent letter n-grams in order.  A document's
own most frequent n-grams are looked up in each profile; the language with the
smallest summed difference of ranks (out-of-place distance) wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import map_frames, read_corpus

PROFILE_SIZE = 300
LONGEST = 3  # letters of the longest n-gram; 21 bits each fit one 64-bit key
UNKNOWN = "und"
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
_SLICE_CHARS = 1 << 18
_SPACE = 32

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Whether each code point is a letter; made once per Python process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool))
    return _letters[0]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)


def _slices(text: str) -> Iterator[str]:
    """``text`` in slices that end at a space, so that no word is cut."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + _SLICE_CHARS)
        yield text[at : end if end > 0 else len(text)]
        at = end if end > 0 else len(text)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the 1- to 3-grams of ``text`` in lower case, where any
    run of other characters is one space.  Empty when there is no letter."""
    parts = []
    for part in _slices(text):
        raw = part.lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(raw, dtype="<u4").astype(np.int64)
        letter = _letter_table()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, _SPACE)
        # One space for each run of them, and one at either end.
        codes = np.r_[_SPACE, codes[letter | np.r_[False, letter[:-1]]], np.full(int(letter[-1]), _SPACE)]
        grams = [codes[codes != _SPACE]]
        for n in range(2, LONGEST + 1):
            gram = codes[: len(codes) - n + 1].copy()
            for k in range(1, n):
                gram |= codes[k : len(codes) - n + 1 + k] << (21 * k)
            grams.append(gram)
        parts.append(np.unique(np.concatenate(grams), return_counts=True))
    return _merged(parts) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Keys by falling count, ties by key."""
    return keys[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Ranked n-grams per language of ``labelled`` (``text``, ``lang``), counted
    over all its rows; rows with a null in either are ignored.  At most ``size``
    keys per language reach the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                merged, held = [], 0
                for text in texts:
                    merged.append(ngram_counts(text))
                    held += len(merged[-1][0])
                    if held > 2_000_000:
                        merged, held = [_merged(merged)], 0
                keys, counts = _merged(merged)
                yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    totals = (
        labelled.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    profiles: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


class ProfileMatcher:
    """Finds the nearest of several ranked profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.languages = sorted(profiles)
        self.size = size
        every = [profiles[lang] for lang in self.languages]
        self.grams = np.unique(np.concatenate(every)) if every else np.zeros(0, np.int64)
        # One row per n-gram, and a last row for n-grams in no profile.
        self.ranks = np.full((len(self.grams) + 1, len(every)), -1, dtype=np.int64)
        for column, grams in enumerate(every):
            self.ranks[np.searchsorted(self.grams, grams), column] = np.arange(len(grams))

    def match(self, text: str | None) -> tuple[str, float]:
        """Language and score of ``text``; ``und`` and 0 when it has no letter."""
        keys, counts = ngram_counts(text or "")
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0
        own = _most_frequent(keys, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == own, at, len(self.grams))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, higher is nearer) of every
    row, from its whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything when there are no profiles.  Equal distances go to the
    alphabetically first language.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(profiles, size)
        for batch in batches:
            found = pd.DataFrame([matcher.match(t) for t in batch["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=batch["doc_id"])[["doc_id", "lang_pred", "score"]]

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_frames(documents.select("doc_id", "text"), run, f"doc_id {kind}, lang_pred string, score double")


def fold(folds: int):
    """Stable fold number of a document from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def learned_profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from the ``lang`` of the rows that are not held out; a row with a
    null id has no fold and is not learned from."""
    return learn_profiles(documents.where(fold(HELD_OUT_FOLDS) != HELD_OUT_FOLD))


def with_language(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row."""
    held_out = F.coalesce(fold(HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    found = identify(documents, learned_profiles(documents))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows whose language cannot be told, all columns
    unchanged."""
    profiles = learned_profiles(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ProfileMatcher(profiles)
        for batch in batches:
            known = [matcher.match(t.as_py())[0] != UNKNOWN for t in batch.column("text")]
            yield batch.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``."""
    return with_language(read_corpus(spark, root, "documents"))
