"""Structured Streaming jobs that keep stored results current as input keeps arriving.

Each job reads a table folder as a file stream, transforms every micro-batch with the same column
expressions as the batch jobs, and stores what the batch adds (:mod:`cellar.streaming.additions`). State
that must survive restarts lives in two places only: the stream's checkpoint (source offsets per batch,
plus the ``seq`` numbers seen where copies may arrive in different batches) and the stored additions.
These combine in any order, so lines may arrive in any order and in any number of batches and still end
equal to the batch answer.

``run_*`` functions start a stream and return the running query. The function named after the result
reads it at any time. The ``stream_*`` entry points run a stream to completion over everything available
and return the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.parse import strict_utc_instant, utc_date
from cellar.operators.running import checked_long, exact_sum
from cellar.plans.cell_writes import ROSTER_FAMILIES, apply_puts, classify_puts, winning_puts
from cellar.plans.counters import KEY, REQUEST_COLUMNS
from cellar.plans.words import count_words
from cellar.session import read_table, table_path, work_path
from cellar.sources import records
from cellar.streaming.additions import Additions

DAILY = "shop_id string, day string, pay_count bigint"
FINAL_DAILY = "shop_id string, day date, pay_count bigint"
WORDS = "word string, count bigint"
PUTS = "row_key string, family string, qualifier string, value string, seq bigint"
INCREMENTS = "row_key string, family string, qualifier string, amount decimal(38,0), writes bigint"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or a single Parquet file, read as a stream with the schema found there now.

    A file stream lists a folder; a single file is watched through a glob that matches only it.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]" if _is_file(spark, path) else path)


def _is_file(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isFile()


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], state_root: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _quarantine(rejected: DataFrame, state_root: str, batch_id: int) -> None:
    rejected.write.mode("overwrite").parquet(f"{state_root}/quarantine/batch={batch_id}")


# ------------------------------------------------------------------ payments per shop and day

def run_shop_daily_payments(
    spark: SparkSession, source: str, state_root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    result = Additions(spark, f"{state_root}/result", DAILY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = records.parse_payments(batch).persist()
        _quarantine(records.rejected(parsed, ["line_id", "line"]), state_root, batch_id)
        result.add(batch_id, records.accepted(parsed).groupBy("shop_id", "day").agg(F.count(F.lit(1)).alias("pay_count")))
        parsed.unpersist()

    return _start(file_stream(spark, source, max_files_per_trigger).select("line_id", "line"), handle, state_root, available_now)


def shop_daily_totals(spark: SparkSession, state_root: str) -> DataFrame:
    held = Additions(spark, f"{state_root}/result", DAILY).read()
    return held.groupBy("shop_id", "day").agg(F.sum("pay_count").alias("pay_count"))


def stream_shop_daily_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shop daily payment counts maintained by a stream over the payment log."""
    root = work_path(spark, "stream-shop-daily")
    run_shop_daily_payments(spark, table_path(tables_dir, "pay_log"), root).awaitTermination()
    return shop_daily_totals(spark, root)


def run_shop_daily_payments_watermarked(
    spark: SparkSession,
    source: str,
    state_root: str,
    available_now: bool = True,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily counts finalised once event time passes the day's end by ``lateness``; later lines drop."""
    result = Additions(spark, f"{state_root}/result", FINAL_DAILY)
    stream = file_stream(spark, source, max_files_per_trigger).select("line")
    timed = records.payments_min_fields(stream).withColumn("event_time", strict_utc_instant(F.substring("time", 1, 19)))
    daily = (
        timed.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "shop_id")
        .agg(F.count(F.lit(1)).alias("pay_count"))
        .select("shop_id", utc_date(F.col("w.start")).alias("day"), "pay_count")
    )
    return _start(daily, lambda batch, batch_id: result.add(batch_id, batch), state_root, available_now)


def finished_days(spark: SparkSession, state_root: str) -> DataFrame:
    return Additions(spark, f"{state_root}/result", FINAL_DAILY).read()


def stream_shop_daily_payments_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalised per-shop daily counts from a watermarked stream over the payment log."""
    root = work_path(spark, "stream-shop-daily-wm")
    run_shop_daily_payments_watermarked(spark, table_path(tables_dir, "pay_log"), root).awaitTermination()
    return finished_days(spark, root)


# ------------------------------------------------------------------ word counts

def run_word_count(
    spark: SparkSession, source: str, state_root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    result = Additions(spark, f"{state_root}/result", WORDS)
    stream = file_stream(spark, source, max_files_per_trigger).select("value")
    return _start(stream, lambda batch, batch_id: result.add(batch_id, count_words(batch)), state_root, available_now)


def word_totals(spark: SparkSession, state_root: str) -> DataFrame:
    return Additions(spark, f"{state_root}/result", WORDS).read().groupBy("word").agg(F.sum("count").alias("count"))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts maintained by a stream over the free-text lines."""
    root = work_path(spark, "stream-words")
    run_word_count(spark, table_path(tables_dir, "text_lines"), root).awaitTermination()
    return word_totals(spark, root)


# ------------------------------------------------------------------ cell puts

def run_upsert_cells(
    spark: SparkSession,
    source: str,
    state_root: str,
    families: list[str] | tuple[str, ...] = ROSTER_FAMILIES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store the puts that win in each batch, with their ``seq``, and quarantine rejected ones."""
    result = Additions(spark, f"{state_root}/result", PUTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_puts(batch, families).persist()
        _quarantine(classified.where(F.col("reason").isNotNull()), state_root, batch_id)
        result.add(batch_id, winning_puts(classified.where(F.col("reason").isNull())))
        classified.unpersist()

    stream = file_stream(spark, source, max_files_per_trigger).select("seq", *KEY, "value")
    return _start(stream, handle, state_root, available_now)


def upserted_cells(cells_df: DataFrame, state_root: str) -> DataFrame:
    """``cells_df``, the table at the start, with the stream's puts so far, whatever order they came in."""
    held = Additions(cells_df.sparkSession, f"{state_root}/result", PUTS).read()
    return apply_puts(cells_df, winning_puts(held))


def stream_upsert_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster table after a stream of puts, merged as they arrive."""
    root = work_path(spark, "stream-upsert")
    run_upsert_cells(spark, table_path(tables_dir, "put_requests"), root).awaitTermination()
    return upserted_cells(read_table(spark, tables_dir, "cells"), root)


# ------------------------------------------------------------------ counter increments

def run_counter_increments(
    spark: SparkSession, source: str, state_root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Sum increments as they arrive; ``seq`` numbers seen before are dropped by the stream's
    de-duplication state, so a retried copy in a later batch or a replay never counts twice."""
    result = Additions(spark, f"{state_root}/result", INCREMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        summed = [exact_sum(F.col("amount")).cast("decimal(38,0)").alias("amount"), F.count_if(F.col("amount") != 0).alias("writes")]
        result.add(batch_id, batch.groupBy(*KEY).agg(*summed))

    stream = file_stream(spark, source, max_files_per_trigger).select(*REQUEST_COLUMNS).dropDuplicates(["seq"])
    return _start(stream, handle, state_root, available_now)


def counter_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Counters that some request with an amount has written."""
    held = Additions(spark, f"{state_root}/result", INCREMENTS).read()
    totals = held.groupBy(*KEY).agg(F.sum("amount").alias("total"), F.sum("writes").alias("writes"))
    return totals.where(F.col("writes") > 0).select(*KEY, checked_long(F.col("total")).alias("counter"))


def stream_counter_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter table after a stream of increments, each request counted once."""
    root = work_path(spark, "stream-counters")
    run_counter_increments(spark, table_path(tables_dir, "counter_requests"), root).awaitTermination()
    return counter_totals(spark, root)
