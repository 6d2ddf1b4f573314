"""A search index over text lines, and words that look misspelt.

Words are the pieces between single spaces, lower-cased and without the
characters around them that are neither letters nor numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import fold_word
from quarry.operators.aggregate import count_by
from quarry.operators.ranking import top_k
from quarry.session import checkpoint_root, new_run_dir
from quarry.sources.tables import read_table

# Words that each hold more than this share of all index rows: a thousand at most.
COMMON_SHARE = 0.001

# One row per word and line (DuckDB dialect, over text_lines).
TEXT_SEARCH_INDEX_SQL = """
WITH words AS (
  SELECT line_no, regexp_replace(lower(t), '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g') AS word
  FROM (SELECT line_no, unnest(string_split(value, ' ')) AS t FROM text_lines)),
found AS (SELECT word, line_no, count(*) AS tf FROM words WHERE word <> '' GROUP BY 1, 2),
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM found)
SELECT word, line_no, tf, df, tf * ln((SELECT count(*) FROM text_lines) / df) AS score FROM spread
"""

# Words one edit away from a word at least ten times as frequent.
SPELLING_SUSPECTS_SQL = """
WITH words AS (
  SELECT regexp_replace(lower(t), '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g') AS word
  FROM (SELECT unnest(string_split(value, ' ')) AS t FROM text_lines)),
v AS (SELECT word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY 1)
SELECT a.word, a.cnt, arg_min(b.word, (-b.cnt, b.word)) AS meant, max(b.cnt) AS meant_cnt
FROM v a JOIN v b ON b.cnt >= 10 * a.cnt AND abs(length(a.word) - length(b.word)) <= 1
  AND list_aggregate(list_transform(range(0, length(a.word) + 1), lambda i:
        a.word[:i] = b.word[:i] AND (a.word[i+1:] = b.word[i+2:] OR a.word[i+2:] = b.word[i+1:] OR a.word[i+2:] = b.word[i+2:])),
      'bool_or')
GROUP BY a.word, a.cnt
"""


def line_words(lines: DataFrame) -> DataFrame:
    """``line_no`` and ``word``, one row per word of every line."""
    return (
        lines.select("line_no", F.explode(F.split("value", " ")).alias("piece"))
        .select("line_no", fold_word(F.col("piece")).alias("word"))
        .where("word != ''")
    )


def word_index(lines: DataFrame) -> DataFrame:
    """One row per word and line that holds it: ``word``, ``line_no``, ``tf`` (how
    often the line has it), ``df`` (lines that have it) and ``score``, which is
    ``tf * ln(lines / df)``.

    A word in a large share of all lines would put its rows into one task of a join,
    so common words get their ``df`` from a broadcast table.  Each of them holds over
    ``COMMON_SHARE`` of all rows, which bounds that table; the others are joined.
    """
    checkpoint_root(lines.sparkSession)
    found = count_by(line_words(lines), ["word", "line_no"], "tf").checkpoint()
    sizes = count_by(found, ["word"], "df").checkpoint()
    rows = sizes.agg(F.sum("df")).first()[0] or 0
    common = F.broadcast(sizes.where(F.col("df") > rows * COMMON_SHARE))
    rare = sizes.where(F.col("df") <= rows * COMMON_SHARE)
    with_df = found.join(common, "word").unionByName(found.join(common, "word", "left_anti").join(rare, "word"))
    score = F.col("tf") * F.ln(F.lit(float(lines.count())) / F.col("df"))
    return with_df.select("word", "line_no", "tf", "df", score.alias("score"))


def write_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` sorted by word over all files, so that a search
    reads only the parts that can hold its words.  Very common words span files."""
    index = word_index(lines)
    index.repartitionByRange("word", "line_no").sortWithinPartitions("word", "line_no").write.parquet(path)


def search(index: DataFrame, words: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` lines that match ``words`` best: ``line_no`` and the sum of its
    scores.  Words are compared as the index holds them, whatever their case."""
    wanted = index.sparkSession.range(1).select(
        F.array_distinct(F.array(*[fold_word(F.lit(w)) for w in words])).alias("w")
    ).first()["w"]
    hits = index.where(F.col("word").isin(wanted)).groupBy("line_no").agg(F.sum("score").alias("score"))
    return top_k(hits, k, [F.desc("score"), F.asc("line_no")])


def _better(cnt: Column, word: Column) -> Column:
    """Sorts first for the more frequent, then the smaller word."""
    return F.struct((-cnt).alias("rarity"), word.alias("word"))


def misspelt(lines: DataFrame, times: int = 10) -> DataFrame:
    """Words one inserted, deleted or replaced character away from a word at least
    ``times`` as frequent: ``word``, ``cnt``, ``meant`` and ``meant_cnt``.

    Words that differ in one place are equal without it.  Each word is taken apart
    once per place; of the words that share a rest only the two most frequent matter,
    so no pairs of words are ever formed.
    """
    checkpoint_root(lines.sparkSession)
    vocabulary = count_by(line_words(lines), ["word"]).checkpoint()
    places = vocabulary.select("word", "cnt", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place"))
    cut = places.withColumn(
        "rest", F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)"))
    )
    own = _better(F.col("cnt"), F.col("word"))
    # Replaced: same rest at the same place.
    best = cut.groupBy("place", "rest").agg(F.min(own).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    among = cut.join(best, ["place", "rest"])
    second = among.where(F.col("word") != F.col("first.word")).groupBy("place", "rest").agg(F.min(own).alias("second"))
    replaced = among.where(F.col("word") != F.col("first.word")).select("word", F.col("first").alias("other")).unionByName(
        best.join(second, ["place", "rest"]).select("first.word", F.col("second").alias("other"))
    )
    # Inserted or deleted: the rest is itself a word.
    shorter = cut.select("word", "cnt", "rest").distinct().join(
        vocabulary.select(F.col("word").alias("rest"), F.col("cnt").alias("rest_cnt")), "rest"
    )
    longer = shorter.select(F.col("rest").alias("word"), own.alias("other"))
    shorter = shorter.select("word", _better(F.col("rest_cnt"), F.col("rest")).alias("other"))
    nearest = replaced.unionByName(shorter).unionByName(longer).groupBy("word").agg(F.min("other").alias("other"))
    return (
        vocabulary.join(nearest, "word")
        .select("word", "cnt", F.col("other.word").alias("meant"), (-F.col("other.rarity")).alias("meant_cnt"))
        .where(F.col("meant_cnt") >= F.col("cnt") * times)
    )


def text_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Search index of ``text_lines``, written to a table sorted by word."""
    out = new_run_dir(spark, "text_search_index")
    write_index(read_table(spark, root, "text_lines"), out)
    return spark.read.parquet(out)


def spelling_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Probably misspelt words of ``text_lines`` with the word probably meant."""
    return misspelt(read_table(spark, root, "text_lines"))
