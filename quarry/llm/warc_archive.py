"""A content-addressed WARC archive: payload bytes once, record headers exactly.

The archive folder holds two tables.  ``payloads`` has each distinct payload once
under its SHA-256.  ``records`` has every record's header block as it stands in a
WARC file.  Reading joins the two and checks each payload against its digest, so
every original record can be rebuilt byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus
from quarry.session import new_run_dir

SMALLEST_REVISIT = 100  # bytes; smaller payloads are always stored as a response
RECORD_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def record_headers(date: str = RECORD_DATE) -> Column:
    """Header block of one record: the WARC headers, then the HTTP headers.  Line
    breaks in an address are percent-encoded; a null address has no header."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(_LINE * 2),
    )
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "),
            (F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string"),
        ),
    ]
    return F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2), http)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8, empty when null.  Among records with one
    payload of at least ``SMALLEST_REVISIT`` bytes, that with the smallest
    ``page_id`` is the response and the others revisit it; rows that repeat the
    smallest id are responses too, and a row without an id revisits if it can.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    found = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest")
    ).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    found.select("payload_digest", "payload").dropDuplicates(["payload_digest"]).write.parquet(f"{folder}/payloads")
    # Only digests and ids are shuffled to find the first page of each payload.
    first = (
        found.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"))
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    (
        found.drop("payload")
        .join(first, "payload_digest", "left")
        .withColumn("refers_to", refers_to)
        .select("page_id", "payload_digest", record_headers().alias("headers"))
        .write.parquet(f"{folder}/records")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with its full payload.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both measured on
    the stored payload), ``record_type``, ``refers_to``, ``headers``, ``payload`` and
    ``record``, the exact bytes of the record in a WARC file.  Reading fails when
    a payload does not have the digest its record names.
    """
    records = spark.read.parquet(f"{folder}/records")
    stored = spark.read.parquet(f"{folder}/payloads").select("payload_digest", "payload")

    def header(name: str) -> Column:
        return F.regexp_extract("headers", rf"(?md)^{name}: (?:<urn:page:)?([^>\r]*)", 1)

    kind = records.schema["page_id"].dataType
    told = header("WARC-Payload-Digest")
    revisit = header("WARC-Type") == "revisit"
    digest = F.when(told == F.concat(F.lit("sha256:"), F.col("measured")), F.col("measured")).otherwise(
        F.raise_error(F.concat(F.lit("payload is missing or damaged: "), told))
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    # Measured on each record's own payload, so a record that lacks it is noticed.
    rebuilt = records.join(stored, "payload_digest", "left").withColumn("measured", F.sha2("payload", 256))
    return rebuilt.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.when(revisit, header("WARC-Refers-To").cast(kind)).alias("refers_to"),
        "headers",
        "payload",
        F.concat(F.encode("headers", "UTF-8"), body, F.lit((_LINE * 2).encode())).alias("record"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` in a fresh folder and list the records read back."""
    folder = new_run_dir(spark, "warc_archive")
    write_archive(read_corpus(spark, root, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# What the archive must say about each page, from the pages alone.
ARCHIVED_PAGES_SQL = """
with p as (select page_id, encode(coalesce(html, '')) as payload from pages),
     q as (select page_id, octet_length(payload) as payload_bytes, sha256(payload) as payload_digest,
                  min(page_id) over (partition by payload) as first_id from p)
select page_id, payload_bytes, payload_digest,
       case when payload_bytes >= 100 and page_id <> first_id then 'revisit' else 'response' end as record_type,
       case when payload_bytes >= 100 and page_id <> first_id then first_id end as refers_to
from q
"""
