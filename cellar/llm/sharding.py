"""Split a corpus into contiguous shards of near-equal byte size.

Documents are put in one global order (by id) and laid end to end. A document's shard follows from
where its middle falls on that line, so shards are contiguous in the order and differ from the
target by less than one document. The line is never walked by one task: documents are cut into
range partitions, each partition is summed, and the prefix sums of those totals give every
partition its starting offset.

Defined results: a null text has no bytes; an empty table gives an empty result; a null id sorts
first; repeated rows are placed one after the other and may fall on both sides of a cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.session import read_table, work_path

ROW_OVERHEAD_BYTES = 8
DEFAULT_SHARDS = 24


def stored_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and a fixed length header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_OVERHEAD_BYTES)).cast("bigint")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shard_assignments(docs: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: one row per document, slots gapless from 0 in each shard."""
    order = ["doc_id", "text_crc32", "size"]
    path = work_path(docs.sparkSession, "shard-order")
    # Written once: range boundaries are sampled, so a recomputed partition could hold other rows.
    (
        docs.select("doc_id", stored_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"))
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )
    ranged = docs.sparkSession.read.parquet(path)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = ranged.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )

    within = Window.partitionBy("part").orderBy(*order)
    placed = (
        ranged.withColumn("bytes_here", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row_here", F.row_number().over(within))
        .join(offsets, "part")
        # twice the document's midpoint over twice the total keeps the division in whole numbers
        .withColumn("shard", F.expr(f"cast((2 * (bytes_before + bytes_here) - size) * {int(shards)} div (2 * all_bytes) as int)"))
        .withColumn("row", F.col("rows_before") + F.col("row_here"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def with_shard(docs: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """``docs`` plus a ``shard`` column, without moving any text.

    Shards are contiguous, so the first document of each shard is enough to place every row. Rows
    that share both id and text stay in one shard. A column already called ``shard`` is replaced.
    """
    starts = (
        shard_assignments(docs, shards)
        .where("slot = 0 and shard > 0")
        .select("shard", "doc_id", "text_crc32")
        .orderBy("shard")
        .collect()  # at most one row per shard
    )
    id_type = docs.schema["doc_id"].dataType
    here = F.struct(F.col("doc_id").alias("a"), text_checksum(F.col("text")).alias("b"))
    shard = F.lit(0)
    for s in starts:
        start = F.struct(F.lit(s["doc_id"]).cast(id_type).alias("a"), F.lit(s["text_crc32"]).cast("bigint").alias("b"))
        shard = F.when(here >= start, F.lit(s["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard.cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    placed = shard_assignments(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
