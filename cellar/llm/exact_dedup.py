"""Find documents with identical text through an extendible-hash index kept in shared files.

The index has one entry per distinct text. A directory maps the leading bits of a text's 64-bit hash
to a bucket. It starts with one bucket and doubles wherever a bucket would hold more than
``capacity`` hashes, so buckets stay even. Each bucket is owned by one task, which receives the texts of
that range of hashes, compares those that share a hash in full, chooses the id that stays, and chains
different texts under their common hash.

Texts repeated more than ``often`` times are folded before they are sent to their owner, so one that
makes up a large share of the corpus arrives as a single row. Looking up a document needs only its hash and digest, not its text.

Defined results: texts are equal when they match after each run of ASCII white space is replaced by
one space; a null text counts as empty; a null id never becomes the kept id unless all ids of its
group are null; rows that repeat the kept id with the same text all count as kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import one_spaced
from cellar.session import read_table, stored

BUCKET_CAPACITY = 1 << 14
OFTEN = 64
MAX_DEPTH = 16  # the directory has at most 65,536 cells, whatever the corpus


def _directory(entries: DataFrame, depth: int, capacity: int) -> DataFrame:
    """``cell -> bucket``: each cell of the leading ``depth`` bits joins the widest prefix that fits."""
    prefixes = (
        entries.groupBy("cell")
        .count()
        .select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
        .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - bits)"))
    )
    fitting = (
        prefixes.groupBy("bits", "prefix").agg(F.sum("count").alias("held")).where((F.col("held") <= capacity) | (F.col("bits") == depth))
    )
    return (
        prefixes.join(fitting, ["bits", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("bits", "prefix")).alias("b"))
        .select("cell", (F.shiftleft("b.bits", MAX_DEPTH + 1) + F.col("b.prefix")).alias("bucket"))
    )


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY, often: int = OFTEN) -> DataFrame:
    """One row per distinct text: ``bucket, hash, chain, text_sha256, keep_id, group_size``."""
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("body")).select("doc_id", "body", F.xxhash64("body").alias("hash"))
    counts = stored(texts.groupBy("hash").agg(F.count("*").alias("held")), "text-hashes")
    hashes, rows = counts.agg(F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(1, hashes / capacity))) + 3)
    cell = F.expr(f"cast(shiftrightunsigned(hash, {64 - depth}) as int)")

    # At most 2^20 hashes can each hold more than a 2^20th of all rows, so they fit a broadcast.
    hot = F.broadcast(counts.where(F.col("held") > max(often, rows >> 20)).select("hash"))
    single = texts.join(hot, "hash", "left_anti").select("hash", "body", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"))
    folded = texts.join(hot, "hash", "left_semi").groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))

    directory = F.broadcast(_directory(counts.withColumn("cell", cell), depth, capacity))  # at most 2^MAX_DEPTH rows
    owned = single.unionByName(folded).withColumn("cell", cell).join(directory, "cell").repartition("bucket")
    # Grouping and chaining happen where `repartition` has put a bucket: its owner compares the texts.
    told_apart = owned.groupBy("bucket", "hash", "body").agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    chain = Window.partitionBy("bucket", "hash").orderBy("text_sha256")
    index = told_apart.select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size").withColumn("chain", F.row_number().over(chain))
    return stored(index.select("bucket", "hash", "chain", "text_sha256", "keep_id", "group_size"), "text-index")


def look_up(docs: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` found in the index."""
    keyed = docs.select("doc_id", one_spaced(F.col("text")).alias("body")).select(
        "doc_id", F.xxhash64("body").alias("hash"), F.sha2("body", 256).alias("text_sha256")
    )
    return keyed.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    return look_up(docs, build_index(docs))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return mark_exact_copies(read_table(spark, tables_dir, "documents"))
