import hashlib
import os
import re

import duckdb

from quarry.llm import exact_dedup
from tests.llm.corpus import ODD, documents, prose


def test_groups_of_odd_rows(spark):
    found = exact_dedup.exact_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[1]["keep_id"] == by_id[2]["keep_id"] == 2 and by_id[1]["group_size"] == 2
    assert by_id[4]["keep_id"] == 5 and by_id[4]["group_size"] == 3 and not by_id[4]["kept"]
    assert sum(r["kept"] for r in found if r["doc_id"] == 5) == 1
    assert by_id[None]["kept"] and by_id[6]["kept"]
    assert by_id[6]["text_sha256"] == hashlib.sha256(dict(ODD)[6].encode()).hexdigest()


def test_texts_that_share_most_chunks_stay_apart(spark):
    long = prose(9, 20_000)
    texts = {1: long, 2: long + ".", 3: "x" + long, 4: long[:50_000] + "-" + long[50_000:], 5: long}
    found = {r["doc_id"]: r["group_size"] for r in exact_dedup.exact_groups(documents(spark, texts)).collect()}
    assert found == {1: 2, 2: 1, 3: 1, 4: 1, 5: 2}


def test_chunks_rebuild_the_text():
    text = prose(4, 9_000) + "z" * 20_000
    chunks = re.findall(exact_dedup.CHUNKS, text)
    assert "".join(chunks) == text and max(map(len, chunks)) <= 8192
    moved = re.findall(exact_dedup.CHUNKS, "one more beginning " + text)
    assert len(set(chunks) & set(moved)) > len(set(chunks)) // 2


def test_kept_rows_keep_their_columns(spark):
    docs = documents(spark, ODD)
    kept = exact_dedup.without_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8]


def test_empty_table(spark):
    assert exact_dedup.exact_groups(documents(spark, [])).count() == 0


def test_against_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    with duckdb.connect() as db:
        db.execute(f"create view documents as select * from '{root}/documents.parquet'")
        want = sorted(db.execute(exact_dedup.DUPLICATE_DOCUMENTS_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup.duplicate_documents(spark, root).collect()) == want
