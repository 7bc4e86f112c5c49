"""Incremental loads of the payment log, one arrival date after another.

The stored table holds every payment once, with the date of the first load that held it. A load adds only
payments whose user, shop and time are not stored yet, and only malformed lines whose ``line_id`` is not,
so running it again, or after a stop, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.session import read_table
from cellar.sources import records
from cellar.sources.appends import append_new, fresh_database

PAYMENT = ["user_id", "shop_id", "time", "day"]


def load_arrivals(lines: DataFrame, database: str) -> None:
    """Add the payments of ``lines`` (``line_id, line, arrived_at``) to ``payments`` in ``database``.

    ``lines`` may hold one arrival date or many; those without ``arrived_at`` come before all others.
    Malformed lines go to ``malformed_lines``. Load dates in their order, or a payment that was delivered
    twice counts for the load that ran first.
    """
    parsed = records.parse_payments(lines.select("line_id", "line", F.to_date("arrived_at").alias("load_date")))
    arrived = records.accepted(parsed)
    # A null date is the lowest of structs, so lines without an arrival date come first.
    new = arrived.groupBy(*PAYMENT).agg(F.min(F.struct("load_date")).alias("first")).select(*PAYMENT, "first.load_date")
    malformed = records.rejected(parsed, ["line_id", "line", "load_date"])
    append_new(new, f"{database}.payments", PAYMENT, partition="day")
    append_new(malformed, f"{database}.malformed_lines", ["line_id"])


def load_gains(payments: DataFrame) -> DataFrame:
    """Per load, shop and day: the payments that the load added, and how many there are since."""
    gained = payments.groupBy("load_date", "shop_id", "day").agg(F.count("*").alias("new_payments"))
    # At most one row per load in each window.
    so_far = Window.partitionBy("shop_id", "day").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return gained.select("load_date", "shop_id", "day", "new_payments", F.sum("new_payments").over(so_far).alias("total_payments"))


def payment_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each arrival date added to every shop's days: the history in one load, then its last date."""
    database = fresh_database(spark, "payment_loads")
    log = read_table(spark, tables_dir, "pay_log")
    date = F.to_date("arrived_at")
    latest = log.agg(F.max(date)).first()[0]
    is_latest = F.coalesce(date == F.lit(latest).cast("date"), F.lit(False))
    load_arrivals(log.where(~is_latest), database)
    load_arrivals(log.where(is_latest), database)
    return load_gains(spark.table(f"{database}.payments"))


PAYMENT_DAILY_LOAD_SQL = """
WITH split AS (
  SELECT arrived_at::DATE AS load_date, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log
), pay AS (
  SELECT load_date, f[1] AS user_id, f[2] AS shop_id, f[3] AS time FROM split WHERE len(f) >= 3 AND length(f[3]) >= 10
), firsts AS (
  SELECT user_id, shop_id, time, CASE WHEN count(*) = count(load_date) THEN min(load_date) END AS load_date
  FROM pay GROUP BY user_id, shop_id, time
), gained AS (
  SELECT load_date, shop_id, substring(time, 1, 10) AS day, count(*)::BIGINT AS new_payments FROM firsts GROUP BY ALL
)
SELECT *, (sum(new_payments) OVER (PARTITION BY shop_id, day ORDER BY load_date NULLS FIRST))::BIGINT AS total_payments
FROM gained
"""
