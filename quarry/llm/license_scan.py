"""Licence notices in documents: exact phrases and near-complete notice texts.

Notices are found by an exact set-similarity join between notice templates and all
windows of words of a text, across its line breaks.  Words are ordered by how rare
they are in the whole corpus; a window can only hold enough of a template when it has
one of the template's rarest words (prefix filter), so only the words around those are
kept.  They need enough shared words in all (length filter), and a window enough words
from its start on (positional filter).  What remains is compared exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read_corpus, settled, whole_text

# Words once A-Z are lower-cased: runs of a-z, 0-9 and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences that stand in licence notices, with the label each one gives.  Words in
# brackets name the licence or its version and must stand in the text as they are.
NOTICES = {
    "Licensed under the [Apache License], Version [2.0]": "apache-2.0",
    "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]": "apache-2.0",
    "This work is licensed under the [GNU General Public License], [version 3]": "gpl-3.0",
    "This work is licensed under the [GNU General Public License], [version 2]": "gpl-2.0",
    "you can redistribute it and/or modify it under the terms of the [GNU General Public License]": "gpl",
    "Released under the [MIT License]": "mit",
    "Released under the [BSD License]": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "subject to the terms of the [Mozilla Public License], v. [2.0]": "mpl-2.0",
    "Licensed under [CC BY-NC 4.0]": "cc-by-nc-4.0",
    "Licensed under [CC BY-SA 4.0]": "cc-by-sa-4.0",
    "Licensed under [CC BY 4.0]": "cc-by-4.0",
    "licensed under a [Creative Commons Attribution 4.0] International License": "cc-by-4.0",
    "This is free and [unencumbered software] released into the [public domain]": "unlicense",
}
CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Start and label of every place where the phrase's words stand in a row."""
    parts = phrase.split(" ")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda at: F.slice(words, at + 1, len(parts)) == F.lit(parts),
    )
    return F.transform(starts, lambda at: F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))


def _template_table(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    table = spark.createDataFrame(list(notices.items()), "notice string, label string")
    names = F.regexp_extract_all("notice", F.lit(r"\[([^\]]*)\]"), F.lit(1))
    return table.select(
        "notice",
        "label",
        F.size(words_of(F.col("notice"))).alias("length"),
        F.array_distinct(words_of(F.col("notice"))).alias("words"),
        F.transform(names, lambda name: _spaced(words_of(name))).alias("names"),
    )


def _spaced(words: Column) -> Column:
    """``words`` as one text with a space around each, so that whole words are searched."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _rarest_first(documents: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts of the whole corpus that have them."""
    shared = F.array_intersect(F.lit(words), words_of(whole_text()))
    counts = documents.select(F.explode(shared).alias("word")).groupBy("word").count().collect()
    number = {r["word"]: r["count"] for r in counts}
    return sorted(words, key=lambda w: (number.get(w, 0), w))


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licence mentions in every row of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_words``; ``n_base``, the places where a phrase stands;
    ``first_word`` and ``last_word``, the first and last such place (words from 0,
    null without one); ``base_labels`` of the phrases; ``labels`` with those of the
    notices of which some window of words has at least ``containment`` of the distinct
    words and all names in brackets, a window being longer than the notice by as much as
    ``1 / containment``; and ``score``, 1 with a phrase, else the largest such share, else 0.  Labels are
    distinct, sorted and joined by commas.  A null text is empty.

    ``notices`` is a parameter of a few sentences, so its word table is small.
    """
    spark = documents.sparkSession
    templates = [r.asDict() for r in _template_table(spark, notices).collect()]
    needed = {t["notice"]: max(1, ceil(containment * len(t["words"]) - 1e-9)) for t in templates}
    windows = {t["notice"]: ceil(t["length"] / containment - 1e-9) for t in templates}
    widest = max(windows.values(), default=1)
    order = _rarest_first(documents, sorted({w for t in templates for w in t["words"]}))
    prefixes = []
    for t in templates:
        ranked = sorted(t["words"], key=order.index)
        for word in ranked[: len(ranked) - needed[t["notice"]] + 1]:
            prefixes.append((word, windows[t["notice"]], len(ranked), needed[t["notice"]], t["label"], ranked, t["names"]))
    telling = sorted({p[0] for p in prefixes})

    # One pass keeps, per row, its figures and the words around each telling word: all
    # that can share a window with it.
    def around(at: Column) -> Column:
        first = F.greatest(at - widest + 1, F.lit(0))
        return F.struct(F.get("words", at).alias("word"), F.slice("words", first + 1, at - first + widest).alias("near"))

    telling_places = F.filter(
        F.sequence(F.lit(0), F.size("words")), lambda at: F.array_contains(F.lit(telling), F.get("words", at))
    )
    near = F.when(F.arrays_overlap("words", F.lit(telling)), F.transform(telling_places, around))
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    mentions = "(?i)" + "|".join(gap.join(p.split(" ")) for p in phrases)
    hit_words = F.when(F.col("mentioned"), F.col("words")).otherwise(F.array().cast("array<string>"))
    places = [_phrase_places(F.col("hit_words"), phrase, label) for phrase, label in phrases.items()]
    rows = settled(
        documents.select("doc_id", words_of(whole_text()).alias("words"), whole_text().rlike(mentions).alias("mentioned"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), hit_words.alias("hit_words"), near.alias("near"))
        .select("doc_id", "n_words", F.flatten(F.array(*places)).alias("places"), "near")
        .withColumn("row", F.monotonically_increasing_id())
    )
    index = F.broadcast(
        spark.createDataFrame(
            prefixes,
            "word string, width int, size int, needed int, label string, notice_words array<string>, names array<string>",
        )
    )
    window = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("near")), lambda at: F.size("near") - at >= F.col("needed")),
        lambda at: F.slice("near", at + 1, F.col("width")),
    )
    named = F.filter(window, lambda words: F.forall("names", lambda name: F.contains(_spaced(words), name)))
    found = (
        rows.select("row", F.explode("near").alias("one"))
        .select("row", "one.*")
        .join(index, "word")
        .where(F.size(F.array_intersect("near", "notice_words")) >= F.col("needed"))
        .withColumn("overlap", F.array_max(F.transform(named, lambda words: F.size(F.array_intersect(words, "notice_words")))))
        .where(F.col("overlap") >= F.col("needed"))
        .groupBy("row")
        .agg(F.collect_set("label").alias("notice_labels"), F.max(F.col("overlap") / F.col("size")).alias("share"))
    )
    starts, base = F.col("places.at"), F.array_distinct("places.label")
    every = F.array_union(base, F.coalesce("notice_labels", F.array().cast("array<string>")))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence mentions in every row of ``documents``."""
    return scan_licenses(read_corpus(spark, root, "documents"))
