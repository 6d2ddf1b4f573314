"""Word statistics over a table of text lines (``line_no``, ``value``).

Tokens follow one rule everywhere: trailing spaces are dropped and the line is
split on every single space, so leading or doubled spaces give empty tokens,
an empty line is one empty token and a line of spaces only gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import fold_word, space_tokens
from quarry.operators.aggregate import count_by
from quarry.operators.sketches import heavy_hitters
from quarry.session import new_run_dir
from quarry.sinks.files import write_table
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines

# Token frequencies, most frequent first (DuckDB dialect, over text_lines).
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY word ORDER BY cnt DESC, word
"""

# Counts of lower-cased tokens without outer non-letter, non-digit characters.
WORD_COUNT_FOLDED_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT regexp_replace(lower(t), '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g') AS word
      FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
                               ELSE string_split(rtrim(value, ' '), ' ') END) AS t
            FROM text_lines))
WHERE word <> ''
GROUP BY word
"""

# One row per token with its 1-based position in the line.
TEXT_TOKENS_SQL = """
SELECT line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_no, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
                           ELSE string_split(rtrim(value, ' '), ' ') END AS t
      FROM text_lines)
"""

# Copies, first line and token count of every distinct line text.
TEXT_LINE_STATS_SQL = """
SELECT value, count(*) AS copies, min(line_no) AS first_line,
       CAST(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN 0
                 ELSE len(string_split(rtrim(value, ' '), ' ')) END AS INTEGER) AS tokens
FROM text_lines GROUP BY value
"""

# Adjacent pairs of non-empty tokens within a line.
WORD_BIGRAMS_SQL = """
WITH t AS (
  SELECT line_no, list_filter(string_split(rtrim(value, ' '), ' '), lambda x: x <> '') AS w
  FROM text_lines WHERE NOT (value <> '' AND rtrim(value, ' ') = ''))
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS cnt
FROM (SELECT w, unnest(range(1, len(w))) AS i FROM t WHERE len(w) >= 2)
GROUP BY 1, 2
"""


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_no``, ``pos`` (1-based, empty tokens
    counted) and ``token``."""
    return lines.select(
        "line_no", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")
    ).select("line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token, ordered by count descending then token."""
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return count_by(words, ["word"]).orderBy(F.desc("cnt"), F.asc("word"))


def word_counts_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``word_counts`` straight from text files, one line per row."""
    return word_counts(read_lines(spark, path))


def line_stats(lines: DataFrame) -> DataFrame:
    """Per distinct line text: copies, first line number and token count."""
    stats = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line")
    )
    return stats.withColumn("tokens", F.size(space_tokens(F.col("value"))).cast("int"))


def folded_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of lower-cased tokens stripped of outer punctuation; tokens that
    end up empty are dropped."""
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("token")).select(
        fold_word(F.col("token")).alias("word")
    )
    return count_by(words.where(F.col("word") != ""), ["word"])


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Counts of adjacent non-empty token pairs, never across lines."""
    words = F.filter(space_tokens(F.col("value")), lambda t: t != "")
    n = F.size(F.col("_w"))
    pairs = F.when(
        n >= 2,
        F.arrays_zip(
            F.slice(F.col("_w"), F.lit(1), n - 1).alias("first"),
            F.slice(F.col("_w"), F.lit(2), n - 1).alias("second"),
        ),
    )
    exploded = lines.select(words.alias("_w")).select(F.explode(pairs).alias("_p"))
    return count_by(exploded.select("_p.first", "_p.second"), ["first", "second"])


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Tokens that may hold more than ``support`` of all tokens, with an
    estimated count, in bounded memory per task (see ``heavy_hitters``)."""
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return heavy_hitters(words, "word", support, error).select(
        F.col("item").alias("word"), F.col("est")
    )


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies of ``text_lines``, written in order and returned."""
    out = new_run_dir(spark, "word_count")
    write_table(word_counts(read_table(spark, root, "text_lines")), out)
    return spark.read.parquet(out).orderBy(F.desc("cnt"), F.asc("word"))


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token with its line and position."""
    return tokens(read_table(spark, root, "text_lines"))


def text_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Copies, first line and token count of every distinct line text."""
    return line_stats(read_table(spark, root, "text_lines"))


def word_count_folded(spark: SparkSession, root: str) -> DataFrame:
    """Word counts ignoring case and surrounding punctuation."""
    return folded_word_counts(read_table(spark, root, "text_lines"))


def word_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Counts of adjacent non-empty token pairs within lines."""
    return bigram_counts(read_table(spark, root, "text_lines"))


def approx_word_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Tokens above 0.1% of all tokens, counted in bounded memory."""
    return frequent_words(read_table(spark, root, "text_lines"))
