"""Find benchmark passages inside documents with a prefix-filtered containment join.

A benchmark item is cut into windows of 13 consecutive words (an item of fewer words is one window).
A document contains a window only if it contains every word of it, so one word is a sufficient join
prefix; the window's rarest word in the corpus is the cheapest. Words of the documents are joined to
those prefix words. A match fixes where the window would start, and it is kept if the window fits
into the document there (position and length bounds) and all its words are equal.

The window table is broadcast in blocks of bounded size, so a larger benchmark means more passes over
the documents and not a larger broadcast. The word array of a document is read in place and never
shuffled.

Defined results: null texts have no words; a document without words is clean; rows that repeat id and
text get the same result; an item without words has no windows; a null item id counts as ''.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import unused_name
from cellar.session import read_table, work_path

WINDOW_WORDS = 13
HIT_SHARE = 20  # contaminated when at least one word in 20 is hit
MAX_BROADCAST_WINDOWS = 500_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_CASED_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone; ``lower`` does just that where a text is all ASCII, and is faster."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    return F.array_remove(F.split(_lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def word_total(text: Column) -> Column:
    """``size(words(text))`` without lower-casing the text first."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_CASED_WORDS), "")).cast("bigint")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item, window``: the distinct windows of each item."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        items.where(F.size("w") > 0)
        .select("item", "w", F.explode(starts).alias("start"))
        .select("item", F.slice("w", F.col("start"), F.lit(WINDOW_WORDS)).alias("window"))
        .distinct()
    )


def _with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``window, prefix, offset``: each window's rarest word in the corpus and its place in the window."""
    places = windows.select("window", F.posexplode("window").alias("offset", "word"))
    wanted = places.select("word").distinct()
    parts = _blocks(wanted, "word")
    # The outer form keeps Spark from testing for empty arrays first, which would split every text twice.
    corpus = docs.select(F.explode_outer(words(F.col("text"))).alias("word"))
    counts = reduce(DataFrame.unionByName, [corpus.join(F.broadcast(part), "word").groupBy("word").count() for part in parts])
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("r")
    return places.join(counts, "word", "left").groupBy("window").agg(rarest).select("window", F.col("r.word").alias("prefix"), "r.offset")


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` in parts of about ``MAX_BROADCAST_WINDOWS`` rows, each small enough to broadcast."""
    n = -(-table.count() // MAX_BROADCAST_WINDOWS) or 1
    return [table] if n == 1 else [table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def _document() -> Column:
    """Id and text hash: tells rows apart that share an id, and holds a null id as a value."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def find_windows(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc, start, length, items``: every occurrence of a benchmark window, in words from 0."""
    spark = docs.sparkSession
    path = work_path(spark, "benchmark-windows")
    item_windows = _item_windows(benchmark)
    owners = item_windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    _with_prefix(item_windows.select("window").distinct(), docs).join(owners, "window").write.parquet(path)
    prefixed = spark.read.parquet(path)

    placed = docs.select(_document(), words(F.col("text")).alias("w")).select("doc", "w", F.posexplode_outer("w").alias("pos", "word"))
    start = F.col("pos") - F.col("offset")
    found = (
        (F.col("word") == F.col("prefix"))
        & (start >= 0)
        & (start + F.size("window") <= F.size("w"))
        & (F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    )
    return reduce(
        DataFrame.unionByName,
        [
            placed.join(F.broadcast(part), found).select("doc", start.alias("start"), F.size("window").alias("length"), "items")
            for part in _blocks(prefixed, "window")
        ],
    )


def _measured(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc`` and the measures that ``contamination`` returns, one row per document."""
    spark = docs.sparkSession
    path = work_path(spark, "benchmark-hits")
    find_windows(docs, benchmark).write.parquet(path)
    hits = spark.read.parquet(path)

    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("doc", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    covered_to = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = spans.withColumn("fresh", F.greatest(F.col("end") - covered_to, F.lit(0))).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    items = hits.select("doc", F.explode("items").alias("item")).groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))

    rows = docs.select(_document(), word_total(F.col("text")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    item_list = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(covered.join(items, "doc"), "doc", "left").select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(item_list).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_list, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts words inside any occurrence of a window, overlaps once.
    """
    return _measured(docs, benchmark).select("doc.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged; clean rows stay whatever id they share."""
    own = unused_name(docs, "bad_doc")
    bad = _measured(docs, benchmark).where("contaminated").select(F.col("doc").alias(own)).distinct()
    return docs.join(bad, _document() == F.col(own), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
