"""Counter tables: signed increments applied in call order, reads, multi-column increments.

A request adds ``amount`` to the counter cell (row_key, family, qualifier); an absent cell counts as
0 and a read is an increment by 0 that never creates a cell. Retried copies share a ``seq`` and are
applied once. Totals are exact (DECIMAL(38,0)) and an overflow of the signed 64-bit range fails the
job rather than wrapping.

Final states are plain sums per cell (partial aggregation; order-free). Per-request totals are
running sums in ``seq`` order per cell, computed with :func:`cellar.operators.running.running_sum`,
which bounds the rows any single window task sorts even when one cell receives a large share of
all requests.

Increments change a table of a :class:`cellar.sources.cell_catalog.CellCatalog` once per named batch, so a
batch that is sent again counts nothing twice. The entry points start from an empty ``pay_counters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.running import LONG_MIN, checked_long, exact_sum, running_sum
from cellar.session import read_table
from cellar.sources.cell_catalog import CellCatalog
from cellar.sources.records import payments

KEY = ["row_key", "family", "qualifier"]
REQUEST_COLUMNS = ["seq", "row_key", "family", "qualifier", "amount"]
# The fixed multi-column increment: (family, qualifier, amount) applied to every row in one call.
MULTI_INCREMENT = (("daily", "hit", 1), ("daily", "click", 1), ("weekly", "hit", 10))


def counter_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_requests")


def distinct_increments(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUEST_COLUMNS).dropDuplicates(["seq"])


def totals_in_order(requests: DataFrame) -> DataFrame:
    """Each distinct request with ``total`` = its cell's value right after it."""
    return running_sum(distinct_increments(requests), KEY, "seq", "amount", "total")


def held_counters(cells: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, amount) of stored counters; a text cell among them fails the job."""
    held = F.when(F.col("value").isNull(), F.col("counter")).otherwise(F.raise_error(F.lit("a text cell is not a counter")))
    return cells.select(*KEY, held.alias("amount"))


def add_increments(cells: DataFrame, increments: DataFrame) -> DataFrame:
    """Stored counter cells after ``increments``; counters that exist stay, also at 0."""
    parts = held_counters(cells).withColumn("_write", F.lit(True)).unionByName(
        increments.select(*KEY, "amount", (F.col("amount") != 0).alias("_write"))
    )
    summed = parts.groupBy(*KEY).agg(exact_sum(F.col("amount")).alias("_sum"), F.bool_or("_write").alias("_exists"))
    return summed.where("_exists").select(*KEY, F.lit(None).cast("string").alias("value"), checked_long(F.col("_sum")).alias("counter"))


def store_increments(store: CellCatalog, table: str, requests: DataFrame, batch: str) -> DataFrame:
    """Apply increment ``requests`` to a stored table as ``batch``; returns them with their stored totals."""

    def totals(cells: DataFrame) -> DataFrame:
        # What a counter holds already comes before every request.
        held = held_counters(cells).withColumn("seq", F.lit(LONG_MIN).cast("bigint"))
        out = running_sum(distinct_increments(requests).unionByName(held), KEY, "seq", "amount", "total")
        return out.where(F.col("seq") > F.lit(LONG_MIN).cast("bigint")).select(*REQUEST_COLUMNS, "total")

    return store.apply_batch(table, batch, change=lambda cells, told: add_increments(cells, told), report=totals)


def counter_store(spark: SparkSession) -> CellCatalog:
    """A fresh catalog with an empty table ``pay_counters``."""
    store = CellCatalog.fresh(spark)
    store.create_tables(spark.createDataFrame([("pay_counters", ["daily", "weekly"])], "table_name string, families array<string>"))
    return store


def increment_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct increment request with the total it returns; the counters are stored."""
    return store_increments(counter_store(spark), "pay_counters", counter_requests(spark, tables_dir), "increments")


INCREMENT_COUNTER_SQL = """
WITH r AS (SELECT DISTINCT seq, row_key, family, qualifier, amount FROM counter_requests)
SELECT seq, row_key, family, qualifier, amount,
       (sum(amount) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total
FROM r
"""


def read_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every read (a zero increment) with the value its counter held at that point."""
    out = totals_in_order(counter_requests(spark, tables_dir))
    return out.where(F.col("amount") == 0).select("seq", *KEY, "total")


READ_COUNTERS_SQL = """
WITH r AS (SELECT DISTINCT seq, row_key, family, qualifier, amount FROM counter_requests),
t AS (SELECT *, (sum(amount) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total FROM r)
SELECT seq, row_key, family, qualifier, total FROM t WHERE amount = 0
"""


def counter_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored counter table after all increments."""
    store = counter_store(spark)
    increments = distinct_increments(counter_requests(spark, tables_dir))
    store.apply_batch("pay_counters", "increments", change=lambda cells, _: add_increments(cells, increments))
    return store.read("pay_counters").select(*KEY, "counter")


COUNTER_STATE_SQL = """
WITH r AS (SELECT DISTINCT seq, row_key, family, qualifier, amount FROM counter_requests)
SELECT row_key, family, qualifier, sum(amount)::BIGINT AS counter FROM r
GROUP BY row_key, family, qualifier HAVING count(*) FILTER (WHERE amount <> 0) > 0
"""


def multi_increment_rows(row_keys: DataFrame, increments=MULTI_INCREMENT) -> DataFrame:
    """One increment per (row key, fixed column) of the multi-column call."""
    spec = F.array(*[
        F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"), F.lit(a).cast("bigint").alias("amount"))
        for f, q, a in increments
    ])
    return row_keys.select("row_key", F.inline(spec))


def increment_counters_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the single increments, one multi-column increment per row; the three columns' stored totals."""
    req = distinct_increments(counter_requests(spark, tables_dir))
    multi = multi_increment_rows(req.select("row_key").distinct())
    both = req.select(*KEY, "amount").unionByName(multi)
    store = counter_store(spark)
    store.apply_batch("pay_counters", "increments", change=lambda cells, _: add_increments(cells, both))
    cols = F.lit(False)
    for f, q, _ in MULTI_INCREMENT:
        cols = cols | ((F.col("family") == f) & (F.col("qualifier") == q))
    return store.read("pay_counters").where(cols).select(*KEY, F.col("counter").alias("total"))


INCREMENT_COUNTERS_MULTI_SQL = """
WITH r AS (SELECT DISTINCT seq, row_key, family, qualifier, amount FROM counter_requests),
m AS (SELECT k.row_key, c.family, c.qualifier, c.amount FROM (SELECT DISTINCT row_key FROM r) k,
      (VALUES ('daily', 'hit', 1), ('daily', 'click', 1), ('weekly', 'hit', 10)) c(family, qualifier, amount)),
u AS (SELECT row_key, family, qualifier, amount FROM r
      WHERE (family, qualifier) IN (('daily', 'hit'), ('daily', 'click'), ('weekly', 'hit'))
      UNION ALL SELECT * FROM m)
SELECT row_key, family, qualifier, sum(amount)::BIGINT AS total FROM u GROUP BY ALL
"""


def payments_to_daily_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counter table with one daily counter per (day, shop), incremented once per payment."""
    increments = payments(read_table(spark, tables_dir, "pay_log")).select(
        F.col("day").alias("row_key"), F.lit("daily").alias("family"), F.col("shop_id").alias("qualifier"), F.lit(1).cast("bigint").alias("amount")
    )
    store = counter_store(spark)
    store.apply_batch("pay_counters", "payments", change=lambda cells, _: add_increments(cells, increments))
    return store.read("pay_counters").select(*KEY, "counter")


PAYMENTS_TO_DAILY_COUNTERS_SQL = """
WITH split AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log),
p AS (SELECT f[2] AS shop_id, substring(f[3], 1, 10) AS day FROM split WHERE len(f) >= 3 AND length(f[3]) >= 10)
SELECT day AS row_key, 'daily' AS family, shop_id AS qualifier, count(*)::BIGINT AS counter FROM p GROUP BY day, shop_id
"""
