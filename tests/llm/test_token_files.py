import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import simple8b, token_files
from quarry.llm.tokens import default_tokenizer
from tests.llm.corpus import ODD, documents


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=200), st.data())
def test_round_trip(values, data):
    coded = simple8b.encode(np.array(values, dtype=np.uint64))
    assert simple8b.decode(coded).tolist() == values
    a, b = data.draw(st.integers(0, len(values))), data.draw(st.integers(0, len(values)))
    assert simple8b.decode(coded, a, b).tolist() == values[a:b]


def test_ranges_across_blocks():
    values = np.random.default_rng(1).integers(0, 50_000, 20_000).astype(np.uint64)
    values[::997] = 2**63
    coded = simple8b.encode(values)
    assert len(coded) < 3.2 * len(values)
    for a, b in ((0, 1), (4_000, 9_000), (19_999, 20_000), (5, 20_000)):
        assert (simple8b.decode(coded, a, b) == values[a:b]).all()
    assert len(simple8b.encode(np.zeros(60_000, np.uint64))) < 9_000


def plain(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_files_of_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_TOKENS", 50)
    token_files.write_token_files(documents(spark, ODD), str(tmp_path / "a"), default_tokenizer())
    found = token_files.read_token_files(spark, str(tmp_path / "a"), with_ids=True).collect()
    assert sorted((tuple(r)[:4] for r in found), key=lambda r: r[1]) == plain(ODD)
    assert all(r["ids"][-1] == 2 and len(r["ids"]) == r["n_tokens"] for r in found)
    token_files.write_token_files(documents(spark, []), str(tmp_path / "b"), default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_files_of_the_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = token_files.document_token_files(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[1]) == plain(rows)
