"""Token-id files: all documents in id order, Simple-8b coded.

A file row holds the documents of one stretch of ids: their ids, their numbers of
tokens and one coded string.  Rows carry their place, so the position of every
document in the whole stream follows from one small sum per partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus
from quarry.llm.simple8b import decode, encode
from quarry.llm.tokens import default_tokenizer, shared_encoder, tokenizer_text
from quarry.session import new_run_dir

END_ID = 2
ROW_TOKENS = 1 << 18  # a row closes at the document that reaches this many


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in
    ascending ``doc_id`` order; null texts are empty and null ids come first."""
    definition = tokenizer_text(tokenizer)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        part = TaskContext.get().partitionId()
        held: list[tuple] = []
        before = size = 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype="<u4")
            return pd.DataFrame(
                {
                    "part": [part],
                    "before": [before],
                    "doc_ids": [[i for i, _ in held]],
                    "n_tokens": [[len(x) // 4 for _, x in held]],
                    "ids": [encode(ids)],
                }
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                held.append((None if pd.isna(doc_id) else doc_id, encoder.encode(text) + end))
                size += len(held[-1][1]) // 4
                if size >= ROW_TOKENS:
                    yield row()
                    before, size, held = before + size, 0, []
        if held:
            yield row()

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(run, f"part int, before long, doc_ids array<{kind}>, n_tokens array<long>, ids binary")
        .write.parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as
    little-endian unsigned 32-bit integers; ``with_ids`` adds the ``ids``."""
    files = spark.read.parquet(folder)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, before, doc_ids, n_tokens, data in batch.itertuples(index=False):
                ends = np.cumsum(n_tokens)
                starts = ends - n_tokens
                ids = decode(data).astype("<u4")
                found = pd.DataFrame({"doc_id": doc_ids, "part": part, "start": before + starts, "n_tokens": n_tokens})
                pieces = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
                found["ids_crc32"] = [zlib.crc32(p.tobytes()) for p in pieces]
                if with_ids:
                    found["ids"] = [p.astype(np.int64) for p in pieces]
                yield found

    schema = f"doc_id {kind}, part int, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written partition.
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    found = files.select("part", "before", "doc_ids", "n_tokens", "ids").mapInPandas(run, schema)
    return found.join(offsets, "part").withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all ``documents`` in a fresh folder and list what the
    files hold."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_corpus(spark, root, "documents"), folder, default_tokenizer())
    return read_token_files(spark, folder)
