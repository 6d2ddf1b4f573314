"""Small invented corpora for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
WORDS = "amber basin cedar delta ember fjord grove heron islet jetty knoll larch marsh north otter pines quail ridge stone thorn".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n_words))


def documents(spark, texts: dict[int, str | None] | list[tuple[int | None, str | None]]):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], DOCUMENTS)


# Nulls, blanks, repeats, a repeated row, a null id and one very long text.
ODD = [
    (1, None),
    (2, ""),
    (3, "   \n\t "),
    (4, prose(1, 40)),
    (5, prose(1, 40)),
    (5, prose(1, 40)),
    (6, prose(2, 30_000)),
    (7, "!!! ??? 123"),
    (8, "ünï çödé 中文 🙂 <|endoftext|>"),
    (None, prose(3, 20)),
]
