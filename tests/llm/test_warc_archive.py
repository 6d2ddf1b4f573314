import os

import duckdb
import pytest

from quarry.llm import warc_archive as warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string")


def test_odd_pages_are_rebuilt_exactly(spark, tmp_path):
    long, other = "<p>é</p>" * 40, "x" * 100
    rows = [
        (3, "http://a/", long, "clash"),
        (1, "http://b/\r\nWARC-Type: forged", long, None),
        (1, "http://b/", long, None),
        (2, None, "small", None),
        (4, "http://c/", "small", None),
        (5, "http://d/", None, None),
        (6, "http://e/", "", None),
        (None, "http://f/", other, None),
        (7, "http://g/", other, None),
    ]
    warc.write_archive(pages(spark, rows), str(tmp_path / "a"))
    found = warc.read_archive(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(rows)
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds == [
        (0, "revisit", 7), (1, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1),
        (4, "response", None), (5, "response", None), (6, "response", None), (7, "response", None),
    ]
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    for r in found:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        block, tail = rest[: int(fields[b"Content-Length"])], rest[int(fields[b"Content-Length"]) :]
        http, _, body = block.partition(b"\r\n\r\n")
        assert tail == b"\r\n\r\n" and http.startswith(b"HTTP/1.1 200 OK")
        assert bytes(r["payload"]) == html[r["page_id"]]
        assert body == (b"" if r["record_type"] == "revisit" else html[r["page_id"]])
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4


def test_damaged_payloads_are_noticed(spark, tmp_path):
    warc.write_archive(pages(spark, [(1, "u", "a", None)]), str(tmp_path / "a"))
    damaged = spark.read.parquet(str(tmp_path / "a/payloads")).selectExpr("payload_digest", "cast('b' as binary) payload")
    damaged.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/records")).write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path / "b")).collect()


def test_empty_table(spark, tmp_path):
    warc.write_archive(pages(spark, []), str(tmp_path / "a"))
    assert warc.read_archive(spark, str(tmp_path / "a")).count() == 0


def test_against_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    with duckdb.connect() as db:
        db.execute(f"create view pages as select * from '{root}/pages.parquet'")
        want = sorted(db.execute(warc.ARCHIVED_PAGES_SQL).fetchall(), key=str)
    assert sorted((tuple(r) for r in warc.archived_pages(spark, root).collect()), key=str) == want
