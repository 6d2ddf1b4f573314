import os
import random

import numpy as np
import pytest

from quarry.llm import decontamination as leaks
from tests.llm.corpus import ODD, documents, prose


def plain_edits(passage, text):
    """Fewest edits that turn ``passage`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def edited(text, edits, seed):
    rng = random.Random(seed)
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], ["q"], [letters[at], "q"]])
    return "".join(letters)


def test_banded_edits():
    for seed in range(20):
        passage = prose(seed, 8).replace(" ", "").replace(",", "")
        near = edited(passage, seed % 5, seed)
        region = "zzzzzz" + near + "zzzzzzzz"
        got, _ = leaks.banded_edits(np.frombuffer(passage.encode(), np.uint8), np.frombuffer(region.encode(), np.uint8))
        assert got == plain_edits(passage, region)


@pytest.mark.parametrize("window", [1 << 22, 150])
def test_every_passage_within_budget_is_found(monkeypatch, window):
    monkeypatch.setattr(leaks, "_WINDOW", window)
    passages = [prose(100 + i, 12 + i) for i in range(12)]
    index = leaks.PassageIndex(list(range(12)), passages)
    for seed in range(60):
        number = seed % 12
        copy = edited(passages[number], seed % 12, seed)
        place = seed % 3  # at the start, amid and at the end of the text
        text = prose(seed, 60) * (place > 0) + " " + copy + " " + prose(seed + 999, 60) * (place < 2)
        data = leaks.squeezed(text).tobytes()
        found = {n: e for n, e, _ in index.search(text)}
        for n, p in enumerate(index.passages):
            edits = plain_edits(p.tobytes(), data)
            assert found.get(n) == (edits if edits <= index.budget[n] else None)


def test_case_space_and_punctuation_do_not_hide_a_passage(spark):
    passage = prose(7, 15)
    docs = documents(spark, [*ODD, (20, prose(8, 50) + "\n" + passage.upper().replace(" ", " - ")), (21, prose(8, 50))])
    items = benchmark(spark, [(1, passage), (2, None), (3, ""), (4, "short"), (None, prose(7, 15)), (5, prose(99, 30))])
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in leaks.find_leaks(docs, items).collect()} == {(20, 1, 0), (20, None, 0)}
    clean = leaks.without_leaks(docs, items)
    assert clean.schema == docs.schema and clean.count() == len(ODD) + 1
    assert leaks.find_leaks(docs, benchmark(spark, [])).count() == 0
    assert leaks.find_leaks(documents(spark, []), items).count() == 0


def test_short_passages_are_found_as_whole_words(spark):
    # Made-up questions, shorter than any passage that is searched with edits.
    items = benchmark(spark, [(1, "What is 7 x 8?"), (2, "cat"), (3, "Why so?"), (4, "你好吗"), (5, "--"), (6, "WHY SO")])
    docs = documents(spark, {1: "He asked: what is 7 x 8", 2: "concatenate the cats", 3: "A cat. Why, so!", 4: "他说你好吗我说好", 5: "what is 7 x 80", 6: None})
    found = {(r["doc_id"], r["item_id"]): (r["edits"], r["ends_at"]) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1): (0, 16), (3, 2): (0, 4), (3, 3): (0, 9), (3, 6): (0, 9), (4, 4): (0, 15)}
    assert {r["doc_id"] for r in leaks.without_leaks(docs, items).collect()} == {2, 5, 6}


def test_large_benchmarks_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(leaks, "INDEX_BYTES", 300)
    passages = [(i, prose(200 + i, 15)) for i in range(12)]
    docs = documents(spark, {i: prose(i, 30) + " " + p for i, p in passages})
    found = leaks.find_leaks(docs, benchmark(spark, passages)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(12)]


def test_exact_passages_of_the_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").where("text is not null").collect()
    items = spark.read.parquet(f"{root}/benchmark.parquet").collect()
    plain = {(d["doc_id"], i["item_id"]) for d in docs for i in items if i["text"] in d["text"]}
    found = {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(spark, root).collect()}
    assert plain and plain <= found and len({d for d, _ in found}) < 0.1 * len(docs)
