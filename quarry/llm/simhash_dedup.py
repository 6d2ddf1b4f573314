"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys.

A 64-bit fingerprint is cut into three segments.  When two fingerprints differ
in at most four bits, either some segment is free of errors and another has at
most two (they share the exact segment and a nearby codeword of the other), or
every segment has an error and two of them just one (each of those two has an
untouched half).  One key per such combination therefore finds every link, and
each pair that meets on a key is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_groups
from quarry.llm.corpus import map_frames, read_corpus, settled
from quarry.llm.golay import near_codewords
from quarry.operators.size import broadcast_if_small

MAX_BITS = 4  # what the keys below guarantee to find
SHINGLE_WORDS = 4
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SLICE_BYTES = 1 << 22


def _word_slices(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data`` in slices of a few megabytes, never cutting one."""
    at = 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and data[end] not in b" \t\n\r\x0b\f":
            end += 1
        yield data[at:end].split()
        at = end


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    bit is set when more than half of the shingles' hashes have it.  A text with
    fewer words than a shingle counts as one shingle; without words it is 0.
    """
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_slices((text or "").encode("utf-8", "replace").lower()):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[-(shingle_words - 1) :] if shingle_words > 1 else []
    if total:
        return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])
    return xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED) if tail else 0


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (as a signed long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": values.view(np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_frames(documents.select("doc_id", "text"), run, f"doc_id {kind}, fp long")


def lookup_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, and beside each key the fingerprint's index.
    Fingerprints that differ in at most ``MAX_BITS`` bits share a key."""
    values = values.view(np.uint64)
    parts = [(values >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    near = [near_codewords(p) for p in parts]
    halves = [(p & 0x7FF, p >> 11) for p in parts]
    everyone = np.arange(len(values))
    keys, owners, kind = [], [], 0
    for i in range(3):
        for j in range(3):
            if i == j:
                continue
            kind += 1
            rows, columns = np.nonzero(near[j] >= 0)
            keys.append(kind << 40 | parts[i][rows] << 12 | near[j][rows, columns])
            owners.append(rows)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        for x in halves[i]:
            for y in halves[j]:
                kind += 1
                keys.append(kind << 40 | x << 11 | y)
                owners.append(everyone)
    return np.concatenate(keys), np.concatenate(owners)


def _whole_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted batches recut so that no run of one key is split."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, values = batch["key"].to_numpy(), batch["fp"].to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))  # where the run that may go on begins
        if last or (held and held[-1][0][-1] != keys[-1]):
            held.append((keys[:last], values[:last]))
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held = []
        held.append((keys[last:], values[last:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _tree(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect ``values`` just as all their close pairs would, fewer
    than there are values."""
    left = values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            value = front.pop()
            close = np.bitwise_count(left ^ value) <= max_bits
            if close.any():
                found, left = left[close], left[~close]
                yield np.full(len(found), value), found
                front.extend(found)


def _links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified links among the fingerprints of each key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    two = starts[sizes == 2]
    close = np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits
    yield values[two][close], values[two + 1][close]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        yield from _tree(values[start : start + size], max_bits)


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits``
    differing bits, directly or through others.

    ``documents`` needs ``doc_id`` and ``text``.  Returns one row per row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Texts without words have fingerprint zero
    and are linked like any other.  A null ``doc_id`` is never a ``component_id``
    unless the whole group has none.

    Equal fingerprints are handled once, and fingerprints that meet on a key are
    joined by a tree of links, not by all their pairs, so large groups of copies
    stay cheap.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy()
            keys, owners = lookup_keys(values)
            yield pd.DataFrame({"key": keys, "fp": values[owners]})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, values in _whole_runs(batches):
            # Unsigned, as numpy counts the bits of a negative number's size.
            found = [pair for pair in _links(keys, values.view(np.uint64), max_bits) if len(pair[0])]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    prints = settled(fingerprints(documents, shingle_words))
    links = (
        prints.select("fp")
        .distinct()
        .mapInPandas(spread, "key long, fp long")
        .repartition("key")
        .sortWithinPartitions("key", "fp")
        .mapInPandas(link, "a long, b long")
    )
    roots = connected_groups(links).select(F.col("node").alias("fp"), "root")
    smallest = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    placed = smallest.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(named, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one document of each group, the one with the smallest
    ``doc_id``, all columns unchanged."""
    kept = settled(
        near_groups(documents, shingle_words, max_bits)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("_id"))
    )
    # Texts move only where there are too many ids to send to every task.
    kept = broadcast_if_small(kept, kept.count())
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` with its fingerprint and near-duplicate group."""
    return near_groups(read_corpus(spark, root, "documents"))
