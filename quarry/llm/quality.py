"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics.  Each label's
vectors are described by their mean and a covariance shrunk towards a multiple of
the identity; the score compares the two normal log-densities, whose Mahalanobis
terms come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import map_frames, read_corpus, settled
from quarry.llm.language_id import fold

SHRINKAGE = 0.2
THRESHOLD = 0.7
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
_SLICE_CHARS = 1 << 20

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", ".,;:'\"!?()-", "#$%&*+/<=>@[\\]^_`{|}~")
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)  # the last class: all other bytes
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _members]] = _number
FEATURES = (
    "lower", "upper", "digits", "spaces", "breaks", "points", "symbols", "others",
    "size", "word_length", "variety", "top_word", "repeated_lines", "entropy",
)


def text_statistics(text: str | None) -> np.ndarray:
    """The ``FEATURES`` of a whole text: shares as the arcsine of their root, sizes
    as logarithms.  A null text is an empty one."""
    text = text or ""
    counts, words, lines, n_words = np.zeros(256, dtype=np.int64), Counter(), Counter(), 0
    at = 0
    while at < len(text):  # slices end with a line, so that no word or line is cut
        end = text.find("\n", at + _SLICE_CHARS) + 1 or len(text)
        part, last = text[at:end], end == len(text)
        at = end
        counts += np.bincount(np.frombuffer(part.encode("utf-8", "replace"), np.uint8), minlength=256)
        found = part.split()
        n_words += len(found)
        words.update(found)
        lines.update(map(hash, (part if last else part[:-1]).split("\n")))
    total = max(1, int(counts.sum()))
    shares = np.bincount(_CLASS_OF, counts, len(_CLASSES) + 1) / total
    used = counts[counts > 0] / total
    n_lines = max(1, lines.total())
    return np.array(
        [
            *np.arcsin(np.sqrt(np.minimum(shares, 1))),
            np.log1p(total),
            np.log1p(len(text) / max(1, n_words)),
            np.log1p(len(words)) / np.log1p(max(1, n_words)),
            np.arcsin(np.sqrt(max(words.values(), default=0) / max(1, n_words))),
            np.arcsin(np.sqrt(1 - len(lines) / n_lines)) if lines else 0.0,
            float(-(used * np.log2(used)).sum()),
        ]
    )


def statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the vector ``features`` of every row, from its text alone."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [text_statistics(t) for t in batch["text"]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_frames(documents.select("doc_id", "text"), run, f"doc_id {kind}, features array<double>")


class Discriminant:
    """Two normal densities with shrunken covariances, fitted from moments.

    ``moments`` has, for labels 0 and 1, the number of examples, the sum of their
    vectors and the sum of their outer products.
    """

    def __init__(self, moments: list[tuple[float, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        counts = np.array([m[0] for m in moments])
        self.known = bool((counts > 0).all())
        # Without examples of both labels every text has the share of label 1.
        self.share = float(counts[1] / counts.sum()) if counts.sum() else 0.5
        if not self.known:
            return
        total, sums, squares = (sum(m[i] for m in moments) for i in range(3))
        self.centre = sums / total
        self.scale = np.sqrt(np.maximum(np.diag(squares) / total - self.centre**2, 1e-6))
        self.parts = []
        for count, own_sum, own_squares in moments:
            mean = own_sum / count
            covariance = (own_squares / count - np.outer(mean, mean)) / np.outer(self.scale, self.scale)
            size = len(mean)
            # Few examples say little about a covariance: they shrink it further.
            weight = max(shrinkage, size / (size + count))
            target = max(float(np.trace(covariance)) / size, 0.05) * np.eye(size)
            factor = np.linalg.cholesky((1 - weight) * covariance + weight * target + 1e-9 * np.eye(size))
            log_norm = np.log(count / total) - np.log(np.diag(factor)).sum()
            self.parts.append(((mean - self.centre) / self.scale, np.linalg.inv(factor).T, log_norm))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        if not self.known:
            return np.full(len(features), self.share)
        scaled = (features - self.centre) / self.scale
        zero, one = (norm - 0.5 * (((scaled - mean) @ root) ** 2).sum(axis=1) for mean, root, norm in self.parts)
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to all rows of ``examples`` (``features``, ``quality`` 0 or 1).  Each task
    sends its sums only."""
    size = len(FEATURES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            for label, rows in batch.groupby("quality")["features"]:
                x = np.stack(rows.to_list())
                sums[int(label)] += np.r_[len(x), x.sum(axis=0), (x.T @ x).ravel()]
        label, place = np.indices(sums.shape)
        yield pd.DataFrame({"label": label.ravel(), "place": place.ravel(), "total": sums.ravel()})

    rows = (
        examples.select("features", "quality")
        .where("quality in (0, 1)")
        .mapInPandas(run, "label int, place int, total double")
        .groupBy("label", "place")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    sums = np.zeros((2, 1 + size + size * size))
    for row in rows:
        sums[row["label"], row["place"]] = row["total"]
    return Discriminant([(s[0], s[1 : 1 + size], s[1 + size :].reshape(size, size)) for s in sums], shrinkage)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``) after learning from
    ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1, higher: label 1 likelier) and
    ``predicted`` (1 from ``threshold`` on).  Held-out rows, null labels and rows
    without an id are never learned from.  Empty texts are scored like others.
    """
    known = settled(statistics(documents))
    learned = labels.select("doc_id", "quality").where(fold(HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    model = fit(known.join(learned, "doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = model.score(np.stack(batch["features"].to_list()))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    kind = documents.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(fold(HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    return map_frames(known, run, f"doc_id {kind}, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    return score_quality(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
