import os
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, tokens
from tests.llm.corpus import ODD, documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("slice_chars", [1 << 20, 60])
def test_remembered_words_change_nothing(monkeypatch, slice_chars, special_as_text):
    monkeypatch.setattr(tokens, "_SLICE_CHARS", slice_chars)
    definition = tokens.tokenizer_text(tokens.default_tokenizer())
    encoder = tokens.TextEncoder(definition, 30, special_as_text)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_as_text
    texts = [t for i, t in ODD if i != 6] + ["a  b   c", " x\n y \n\n z ", " a", "a ", "\x1c a \x1cb", "it's we'll 12 45"]
    texts += [prose(i, 50) for i in range(5)]
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == ids


def check_packed(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_plan_holds_every_piece_once():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 101, 5_000), rng.integers(30, 70, 999), np.full(10, 100), np.array([1])):
        histogram = dict(Counter(lengths.tolist()))
        runs = packing.best_plan(histogram, 100)
        held = Counter()
        for run in runs:
            assert run.free == 100 - sum(x for x, _ in run.slots) >= 0
            for length, _ in run.slots:
                held[length] += run.count
        assert held == histogram
    assert sum(r.count for r in packing.best_plan({60: 100, 40: 100, 50: 100}, 100)) == 150


def test_pieces_are_whole_and_packed(spark, tokenizer):
    docs = documents(spark, ODD)
    rows = packing.pack_documents(docs, tokens.default_tokenizer()).collect()
    check_packed(rows, 2048)
    want = Counter()
    for doc_id, text in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cut = (len(ids) - 1) % 2048 + 1
        for piece, (a, b) in enumerate(zip([0, *range(cut, len(ids), 2048)], range(cut, len(ids) + 1, 2048), strict=True)):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    assert packing.pack_documents(documents(spark, []), tokens.default_tokenizer()).count() == 0


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_never_more_sequences_than_best_fit(spark, data_dir, folder):
    rows = packing.packed_documents(spark, os.path.join(data_dir, folder)).collect()
    lengths = [r["length"] for r in rows]
    least = -(-sum(lengths) // 2048)
    assert least <= check_packed(rows, 2048) <= best_fit_decreasing(lengths, 2048)


def test_grouped_configurations_can_beat_best_fit():
    histogram = {60: 20, 50: 40, 40: 20, 34: 60, 33: 120, 26: 80, 24: 80}
    lengths = [x for x, n in histogram.items() for _ in range(n)]
    assert sum(r.count for r in packing.best_plan(histogram, 100)) <= best_fit_decreasing(lengths, 100)


def test_ids_stay_exact_beside_nulls(spark):
    big = 2**60 + 1
    rows = packing.pack_documents(documents(spark, [(big, "one"), (None, None), (big + 1, "two")]), tokens.default_tokenizer())
    assert {r.doc_id for r in rows.collect()} == {big, None, big + 1}
