"""Runs against a brute-force search over all periods."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import periodic_runs
from quarry.llm.periodic_runs import find_runs, repeated_stretches, stretch_report
from tests.llm.corpus import ODD, documents


def brute_force(words):
    """Every longest stretch with each period, the smallest period of each kept."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        k = q
        while k < n:
            end = k
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - k + q >= max(6, 4 * q):
                found.setdefault((k - q, end - k + q), q)
            k = max(end, k) + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_text(rng):
    words = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        block = [rng.choice("abc" if rng.random() < 0.7 else "defghijkl") for _ in range(rng.randint(1, 12))]
        words += (block * 9)[: rng.randint(1, len(block) * rng.randint(1, 8))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(3)
    texts = [repeating_text(rng) for _ in range(1500)]
    sizes = [len(t) for t in texts]
    numbers = np.array([ord(w) for t in texts for w in t])
    runs = find_runs(numbers, np.repeat(np.arange(len(texts)), sizes))
    want, at = [], 0
    for text in texts:
        want += [(s + at, length, q) for s, length, q in brute_force(text)]
        at += len(text)
    assert len(want) > 300
    assert [tuple(r) for r in runs.tolist()] == want


def test_documents_and_their_report(spark, monkeypatch):
    rng = random.Random(4)
    texts = {i: rng.choice([" ", "\n ", "\t"]).join(repeating_text(rng)) for i in range(60)}
    texts |= {2**60 + 1: "x y " * 9, 70: " lead " * 40_000}
    rows = {r.doc_id: r for r in stretch_report(repeated_stretches(documents(spark, texts))).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = text.encode().split()
        words = [w.decode() for w in words]
        runs = brute_force(words) if len(words) < 1000 else [(0, 40_000, 1)]
        row = rows[doc_id]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, (row.start, row.length, row.period)) == (len(runs), best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_odd_rows(spark):
    found = repeated_stretches(documents(spark, ODD).withColumnRenamed("lang", "runs")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in ODD)
    assert {r.collapsed for r in found if r.doc_id in (1, 2, 3)} == {""}
    assert repeated_stretches(documents(spark, {})).collect() == []


def test_long_texts_are_read_in_slices(monkeypatch):
    import quarry.llm.simhash_dedup as slices

    monkeypatch.setattr(slices, "SLICE_BYTES", 16)
    text = ("one two three " * 50 + "end").encode()
    runs, kept = periodic_runs._searched([text, b"", text], 6, 4)
    assert [r.tolist() for r in runs] == [[[0, 150, 3]], [], [[0, 150, 3]]]
    assert kept == ["one two three end", "", "one two three end"]


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.arange(3), np.zeros(3), least_repeats=2)
