"""Exact duplicates found from the ordered identifiers of content-defined chunks.

Every text is cut where its own content says so, each distinct chunk gets one
identifier, and two texts are equal when their identifier lists are.  The texts
themselves never move: only digests and identifiers are shuffled, so a long
document costs no more than a short one for each comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus, settled, whole_text
from quarry.operators.size import broadcast_if_small

BROADCAST_ROWS = 500_000  # ids and digests, about 50 MB

# A chunk ends after a space and one of these letters once it has 1,024
# characters, and at 8,192 characters in any case.
CHUNKS = r"(?s).{1024,8190}?\s[a-g]|.{1,8192}"


def chunk_digests(text: Column) -> Column:
    """The chunks of ``text`` in order, each as its SHA-256, size and a second,
    independent hash; an empty text has none."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0)),
        lambda c: F.struct(
            F.unhex(F.sha2(c, 256)).alias("digest"),
            F.octet_length(c).alias("n_bytes"),
            F.xxhash64(c).alias("check"),
        ),
    )


def exact_groups(documents: DataFrame) -> DataFrame:
    """Group documents with identical text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns, per row: ``doc_id``; ``keep_id``, the largest ``doc_id`` with that
    text, whose row stays; ``group_size``; ``kept``; and ``text_sha256`` in
    lower-case hex.  A null text equals an empty one.  Of repeated rows with one
    ``doc_id`` a single row is ``kept``; a null ``doc_id`` loses to any other.
    """
    text = whole_text()
    rows = settled(
        documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), chunk_digests(text).alias("chunks"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    parts = rows.select("row", F.posexplode("chunks").alias("pos", "chunk")).select("row", "pos", "chunk.*")
    identity = ["digest", "n_bytes", "check"]
    # Distinct chunks: numbered once settled, so a recomputed task cannot renumber them.
    store = settled(parts.select(*identity).distinct().withColumn("chunk_id", F.monotonically_increasing_id()))
    recipes = (
        parts.join(store, identity)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "chunk_id"))).alias("parts"))
        .select("row", F.col("parts.chunk_id").alias("recipe"))
    )
    listed = rows.select("doc_id", "text_sha256", "row").join(recipes, "row", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<bigint>"))
    )
    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    return listed.join(groups, "recipe").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, all columns unchanged.

    Which rows stay is decided from ids and digests, so texts are only filtered, and
    moved only where the list of those ids is too long to be sent to every task."""
    groups = exact_groups(documents).groupBy("doc_id", F.unhex("text_sha256").alias("sha"))
    kept = settled(groups.agg(F.max("kept").alias("kept"), (F.count(F.lit(1)) > 1).alias("again")).where("kept"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.unhex(F.sha2(whole_text(), 256)).alias("sha"))

    def chosen(ids: DataFrame) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col("doc_id").alias("id"), F.col("sha").alias("of_id")), ids.count(), BROADCAST_ROWS)
        return rows.join(ids, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("of_id")), "left_semi")

    once = chosen(kept.where("not again")).select("row.*")
    # Rows repeated with both id and text: one of them stays.
    again = kept.where("again")
    if again.isEmpty():
        return once
    nth = F.row_number().over(Window.partitionBy("doc_id", "sha").orderBy("doc_id"))
    return once.unionByName(chosen(again).withColumn("nth", nth).where("nth = 1").select("row.*"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` with the group of equal texts it is in."""
    return exact_groups(read_corpus(spark, root, "documents"))


# The same result, from whole texts at once.
DUPLICATE_DOCUMENTS_SQL = """
with t as (select doc_id, coalesce(text, '') as text from documents)
select doc_id,
       max(doc_id) over (partition by text) as keep_id,
       count(*) over (partition by text) as group_size,
       doc_id = max(doc_id) over (partition by text) as kept,
       sha256(text) as text_sha256
from t
"""
