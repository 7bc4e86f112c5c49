"""Token statistics over free-text lines.

Lines are split into whitespace tokens with a JVM-side split, exploded, and counted with a
partially aggregated ``groupBy``: a very frequent token costs one row per map task before the
shuffle. Global rankings use a per-partition top-k and one merge of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.text import word_tokens
from cellar.operators.ordering import top_k
from cellar.session import read_table, stored, work_path
from cellar.sources.sinks import write_pairs

# DuckDB tokenization matching ours: split on the five separators, drop empty pieces.
WORD_TOKENS_SQL = """
WITH tok AS (
  SELECT file_name, unnest(list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '')) AS word
  FROM text_lines
)
"""


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def tokens(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), with any ``keep`` columns carried along."""
    return lines.select(*keep, F.explode(word_tokens(F.col(value_col))).alias("word"))


def count_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(word, count) over all lines; repeated lines count every time."""
    return tokens(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Occurrences of every whitespace token, also written as text to ``<out>/text``."""
    return run_word_count(text_lines(spark, tables_dir).select("value"), f"{out or work_path(spark, 'word-count')}/text")


WORD_COUNT_SQL = WORD_TOKENS_SQL + "SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word"


def run_word_count(lines: DataFrame, out_path: str, value_col: str = "value") -> DataFrame:
    """Batch job: write ``word<TAB>count`` lines to a new folder (fails if it exists), and return the counts."""
    counts = stored(count_words(lines, value_col), "word-counts")
    write_pairs(counts, ["word"], "count", out_path)
    return counts


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in byte order."""
    counts = count_words(text_lines(spark, tables_dir).select("value"))
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select("rank", "word", "count")


TOP_WORDS_SQL = WORD_TOKENS_SQL + """, c AS (SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: number of distinct files containing it and total occurrences.

    Tokens are first counted per (word, file) so the distinct-file count runs over pre-aggregated
    pairs rather than over occurrences.
    """
    toks = tokens(text_lines(spark, tables_dir).select("file_name", "value"), keep=("file_name",))
    per_file = toks.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_n").cast("bigint").alias("count")
    )


WORD_FILE_FREQUENCY_SQL = WORD_TOKENS_SQL + """
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count FROM tok GROUP BY word
"""


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their estimated shares.

    One pass with Spark's frequent-items sketch. It never underestimates a count, and with
    ``65 / support`` tracked tokens it overestimates by less than 5% of the support. So no token at or
    above the support is missed, and none below 0.9 times the support is returned.
    """
    words = tokens(text_lines(spark, tables_dir).select("value"))
    tracked, most = math.ceil(65 / support), math.ceil(1.2 / support)
    top = F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked))
    summary = words.agg(top.alias("found"), F.count(F.lit(1)).alias("total"))
    shares = summary.select(F.inline("found"), "total").select(
        F.col("item").alias("word"), (F.col("count") / F.col("total")).alias("share_est")
    )
    return shares.where(F.col("share_est") >= F.lit(0.98 * support))


# ------------------------------------------------------------------ keyword search

def index_words(lines: DataFrame) -> DataFrame:
    """One row per word and file (``occurrences, files, weight``) of ``file_name, value`` lines.

    ``weight`` is the word's occurrences in the file times the logarithm of all files over those that
    contain the word, so a word in every file weighs nothing.
    """
    held = tokens(lines, keep=("file_name",)).groupBy("word", "file_name").agg(F.count("*").alias("occurrences"))
    files = held.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.agg(F.count_distinct("file_name")).first()[0]  # files without words count too
    weight = F.col("occurrences") * F.ln(F.lit(total) / F.col("files"))
    return held.join(files, "word").select("word", "file_name", "occurrences", "files", weight.alias("weight"))


def search_files(index: DataFrame, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` files that match ``words`` best: their weights summed, ties by file name."""
    found = index.where(F.col("word").isin(words)).groupBy("file_name").agg(F.sum("weight").alias("score"))
    return top_k(found, [F.col("score").desc(), F.col("file_name").asc()], k).select("rank", "file_name", "score")


def word_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search index of all text files."""
    return stored(index_words(text_lines(spark, tables_dir).select("file_name", "value")), "word-index")


WORD_SEARCH_INDEX_SQL = WORD_TOKENS_SQL + """, held AS (
  SELECT word, file_name, count(*)::BIGINT AS occurrences FROM tok GROUP BY word, file_name
), spread AS (SELECT *, (count(*) OVER (PARTITION BY word))::BIGINT AS files FROM held)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS weight FROM spread
"""


# ------------------------------------------------------------------ phrases

def neighbours(lines: DataFrame) -> DataFrame:
    """``first, second, count, lift`` for every two words that follow each other within a ``value``.

    ``lift`` compares the count with what chance would give two words this frequent. The counts are
    stored, as the totals per word and overall come from them.
    """
    words = lines.select(word_tokens(F.col("value")).alias("words"))
    # The last word is paired with null, and dropped.
    following = F.arrays_zip(F.col("words").alias("first"), F.slice("words", F.lit(2), F.size("words")).alias("second"))
    pairs = words.select(F.inline(following)).toDF("first", "second").where(F.col("second").isNotNull())
    counts = stored(pairs.groupBy("first", "second").agg(F.count("*").alias("count")), "word-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    as_first = counts.groupBy("first").agg(F.sum("count").alias("firsts"))
    as_second = counts.groupBy("second").agg(F.sum("count").alias("seconds"))
    lift = F.col("count") / F.col("firsts") * F.lit(total) / F.col("seconds")
    return counts.join(as_first, "first").join(as_second, "second").select("first", "second", "count", lift.alias("lift"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one word directly follows another, and how far that exceeds chance."""
    return neighbours(text_lines(spark, tables_dir).select("value"))


WORD_COLLOCATIONS_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT unnest(list_transform(range(1, len(w)), lambda i: {'first': w[i], 'second': w[i + 1]}), recursive := true) FROM t),
c AS (SELECT first, second, count(*)::BIGINT AS count FROM p GROUP BY first, second)
SELECT first, second, count,
       count * (SELECT sum(count) FROM c)::DOUBLE / (sum(count) OVER (PARTITION BY first) * sum(count) OVER (PARTITION BY second)) AS lift
FROM c
"""
