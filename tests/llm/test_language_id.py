import os

import numpy as np

from quarry.llm import language_id as lang
from tests.llm.corpus import ODD, documents


def plain_counts(text):
    s = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    grams = [s[i : i + n] for n in (1, 2, 3) for i in range(len(s) - n + 1)]
    return {g: grams.count(g) for g in set(grams) if g != " "}


def test_counts_of_ngrams():
    text = "Été à l'Étang, 42 fois -- déjà!"
    keys, counts = lang.ngram_counts(text)
    names = ["".join(chr(k >> 21 * i & 0x1FFFFF) for i in range(3)).rstrip("\0") for k in keys.tolist()]
    assert dict(zip(names, counts.tolist(), strict=True)) == plain_counts(text)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = lang.document_languages(spark, root).collect()
    real = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = [r for r in rows if r["held_out"] and real[r["doc_id"]]]
    assert len(rows) == len(real) and len(held) > 100
    assert np.mean([r["lang_pred"] == real[r["doc_id"]] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    found = {r["doc_id"]: r for r in lang.with_language(docs).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 7)] == ["und"] * 4
    assert found[6]["lang_pred"] == "en" and found[None]["held_out"] is False
    assert lang.with_language(documents(spark, [])).count() == 0
    assert {r["doc_id"] for r in lang.known_languages(docs).collect()} == {4, 5, 6, 8, None}
