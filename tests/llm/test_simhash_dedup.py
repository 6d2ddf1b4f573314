import os
import random

import numpy as np
import xxhash

from quarry.llm import simhash_dedup as near
from quarry.llm.golay import near_codewords
from tests.llm.corpus import ODD, documents, prose


def plain_fingerprint(text):
    words = []
    for part in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" "):
        for c in "\t\n\r\x0b\f":
            part = part.replace(c, " ")
        words += [w for w in part.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    """Components of all pairs within four bits, for a few hundred documents."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 4:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in prints}


def test_fingerprint_in_slices(monkeypatch):
    texts = [t for _, t in ODD] + ["a b c", "A B C D", "x y z w v", "one"]
    assert [near.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(near, "SLICE_BYTES", 50)
    assert near.fingerprint(prose(5, 300)) == plain_fingerprint(prose(5, 300))


def test_words_two_bits_apart_share_a_codeword():
    rng = random.Random(1)
    words = np.array([rng.randrange(1 << 23) for _ in range(300)])
    moved = np.array([w ^ (1 << rng.randrange(23)) ^ (1 << rng.randrange(23)) for w in words])
    for a, b in zip(near_codewords(words), near_codewords(moved), strict=True):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_fingerprints_four_bits_apart_share_a_key():
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(2_000)]
    moved = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for v in values]
    sides = []
    for side in (values, moved):
        keys, owners = near.lookup_keys(np.array(side, dtype=np.uint64).view(np.int64))
        found = [set() for _ in side]
        for k, o in zip(keys.tolist(), owners.tolist(), strict=True):
            found[o].add(k)
        sides.append(found)
    assert all(a & b for a, b in zip(*sides, strict=True))


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for i in range(60):
        words = prose(i % 20, 200 + i % 20).split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    texts |= {100: None, 101: "", 102: " \n"}
    found = near.near_groups(documents(spark, texts)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in texts.items()]
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints}
    want = plain_groups(prints)
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert len(set(want.values())) < len(want)


def test_groups_of_the_table_match_all_pairs(spark, data_dir):
    rows = near.near_duplicate_documents(spark, os.path.join(data_dir, "sf0.01")).collect()
    prints = [(r["doc_id"], int(r["fingerprint"], 16)) for r in rows]
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints)


def test_one_run_over_many_batches():
    import pandas as pd

    values = np.arange(7, dtype=np.int64)
    batches = [pd.DataFrame({"key": k, "fp": v}) for k, v in (([1, 2], values[:2]), ([2, 2], values[2:4]), ([2, 3], values[4:6]), ([3], values[6:]))]
    runs = list(near._whole_runs(iter(batches)))
    assert [sorted(set(k.tolist())) for k, _ in runs] == [[1], [2], [3]]
    assert np.concatenate([v for _, v in runs]).tolist() == values.tolist()


def test_odd_rows_and_columns(spark):
    docs = documents(spark, ODD)
    assert near.near_groups(docs).count() == len(ODD)
    kept = near.without_near_copies(docs)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} >= {1, 4, 6, 8}
    assert near.near_groups(documents(spark, [])).count() == 0
