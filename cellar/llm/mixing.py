"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. Targets follow the weights but stop at ``max_repeats`` times the
source's own words; what a capped source cannot take is shared among the others by weight.

A source whose target exceeds its words takes certain whole copies of every document first. The rest
of the target is a sample of fixed size without replacement. A document's probability p of being in it
is in proportion to its length, set so that the expected words equal the rest of the target; documents
for which it would reach 1 are taken for certain. Every document draws random odds, which are divided
by its inclusion odds p / (1 - p), and documents are taken in that order until the words are reached.

The order of a source is never sorted by one task. Ranks fall into buckets; bucket totals show in
which bucket the sample ends, and only that bucket is sorted. Certain documents have a bucket of their
own, ahead of all others.

Defined results: a null text has no words; a null source is a source of its own, last in order; a
source without words has target 0; draws depend on id, text and seed only, so reruns agree and
repeated rows are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.text import word_total
from cellar.session import read_table, work_path

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
ROWS_PER_BUCKET = 50_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, source_rows, target`` from rows of ``source, size``; one row per source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # Sources reach their cap in order of cap per weight. `level` is the words per unit of weight
    # that remain for a source and all after it when all before it are full.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    all_words = F.sum("source_size").over(Window.partitionBy())
    levels = per_source.withColumn("level", (all_words * F.lit(float(total_share)) - full) / open_weight)
    is_open = F.col("cap") > F.col("level") * F.col("weight")
    first_open = F.first(F.when(is_open, F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.withColumn("common", first_open).select(
        "source",
        "source_size",
        "source_rows",
        F.when(F.col("common").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("common") * F.col("weight"))).alias("target"),
    )


def _random_odds(seed: int) -> Column:
    """u / (1 - u) for a uniform u in (0, 1) that depends on the document and the seed alone."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return u / (F.lit(1.0) - u)


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id, source, size, odds`` per document, stored so that texts are read once."""
    path = work_path(docs.sparkSession, "mix-draws")
    docs.select("doc_id", "source", word_total(F.col("text")).alias("size"), _random_odds(seed).alias("odds")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _certain_sizes(ranks: DataFrame, sources: DataFrame) -> DataFrame:
    """``s, certain_size``: the length from which a source's documents are in its sample for certain.

    Shorter documents have probability ``size / certain_size``. With the documents up to some length
    left to chance, their squared lengths over the words still wanted give ``certain_size``; the right
    length is the greatest that does not exceed its own result. Windows hold one row per different
    length, of which a source of n words has fewer than the root of 2n.
    """
    lengths = ranks.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("held"))
    upwards = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    squares = F.sum(F.col("held") * F.col("size").cast("double") * F.col("size")).over(upwards)
    longer = F.col("source_size") - F.sum(F.col("held") * F.col("size")).over(upwards)
    wanted = _join_source(lengths, sources).select("source", "size", squares.alias("squares"), (F.col("rest") - longer).alias("wanted"))
    return (
        wanted.where((F.col("wanted") > 0) & (F.col("squares") >= F.col("size") * F.col("wanted")))
        .groupBy(F.col("source").alias("s"))
        .agg(F.max_by(F.col("squares") / F.col("wanted"), "size").alias("certain_size"))
    )


def _mix_plan(ranks: DataFrame, **targets) -> DataFrame:
    """Per source: its target, its certain copies, and the rank at which its sample ends."""
    spark = ranks.sparkSession
    sources = source_targets(ranks, **targets)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    buckets = F.greatest(F.lit(64), F.ceil(F.col("source_rows") / F.lit(ROWS_PER_BUCKET / 8)))
    sources = (
        sources.withColumn("copies", copies)
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("buckets", buckets)
    )
    sizes = _certain_sizes(ranks, sources)
    sources = sources.join(sizes, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    path = work_path(spark, "mix-sources")
    sources.write.parquet(path)
    sources = spark.read.parquet(path)

    ranked = _join_source(ranks, sources).withColumn("rank", _rank()).withColumn("bucket", _bucket())
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranked.groupBy("source", "bucket")
        .agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("held").over(ahead), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held")))
        .select(F.col("source").alias("s"), F.col("bucket").alias("last_bucket"), "before")
    )
    within = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        ranked.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("last_bucket")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("source", "last_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("last_rank"))
        .withColumnRenamed("source", "s")
    )
    path = work_path(spark, "mix-plan")
    sources.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").write.parquet(path)
    return spark.read.parquet(path)


def _join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Spark broadcasts the per-source rows when they are small, and splits hot sources otherwise."""
    named = sources.withColumnRenamed("source", "named")
    return rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def _rank() -> Column:
    """Random odds over inclusion odds; 0 for certain documents, null where nothing is sampled."""
    size = F.greatest(F.col("size"), F.lit(1))  # a document without words is drawn like one of a single word
    return F.when(size < F.col("certain_size"), F.col("odds") * (F.col("certain_size") - size) / size).when(
        F.col("certain_size").isNotNull(), F.lit(0.0)
    )


def _bucket() -> Column:
    return F.when(F.col("rank") == 0, F.lit(-1)).otherwise(F.floor(F.col("rank") / (F.col("rank") + 1) * F.col("buckets")))


def _times_taken() -> Column:
    sampled = (F.col("bucket") < F.col("last_bucket")) | ((F.col("bucket") == F.col("last_bucket")) & (F.col("rank") <= F.col("last_rank")))
    return F.col("copies") + F.coalesce(sampled, F.lit(False)).cast("int")


def times_taken(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """``doc_id, size, source_size, target, times``: how often the mix repeats each document."""
    rows = _drawn(docs, seed)
    planned = _join_source(rows, _mix_plan(rows, **targets)).withColumn("rank", _rank()).withColumn("bucket", _bucket())
    return planned.select("doc_id", "size", "source_size", "target", _times_taken().alias("times"))


def mix(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "source", word_total(F.col("text")).alias("size"), _random_odds(seed).alias("odds"))
    planned = _join_source(rows, _mix_plan(_drawn(docs, seed), **targets)).withColumn("rank", _rank()).withColumn("bucket", _bucket())
    return planned.select("row", F.explode(F.array_repeat(F.lit(1), _times_taken()))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the standard mix takes from each document."""
    taken = times_taken(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
