"""Jobs over the landed payment log (``user_id,shop_id,time`` lines).

Every job parses the raw lines with :mod:`cellar.sources.records` (one scan, only the needed
columns) and aggregates with built-in operators. Aggregations run partially on the map side before
their shuffle, so a shop holding a large share of all payments costs one pre-aggregated row per map
task, not one row per payment. Distinct counts are planned by Spark as a two-level aggregation keyed
on (group, distinct value), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.parse import strict_date
from cellar.operators.ordering import top_k_per_group
from cellar.session import read_table, stored, work_path
from cellar.sources import records
from cellar.sources.appends import append_new, fresh_database
from cellar.sources.records import payments, payments_min_fields, with_event_time
from cellar.sources.sinks import write_pairs

# DuckDB parse of the payment log shared by the DuckDB SQL below.
PAYMENT_FIELDS_SQL = """
WITH split AS (
  SELECT line_id, arrived_at, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log
), fields AS (
  SELECT line_id, arrived_at, f[1] AS user_id, f[2] AS shop_id, f[3] AS time FROM split WHERE len(f) >= 3
), pay AS (
  SELECT *, substring(time, 1, 10) AS day FROM fields WHERE length(time) >= 10
)
"""


def pay_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pay_log")


# ------------------------------------------------------------------ per shop and day

def daily_counts(pay: DataFrame) -> DataFrame:
    """(shop_id, day, pay_count) over well-formed payment records, repeats counted."""
    return pay.groupBy("shop_id", "day").agg(F.count(F.lit(1)).alias("pay_count"))


def shop_daily_payments(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """How many payments each shop took each day; also written to ``<out>/text``, malformed lines to ``<out>/malformed``."""
    out = out or work_path(spark, "shop-daily-payments")
    return run_shop_daily_payments(pay_log(spark, tables_dir), f"{out}/text", f"{out}/malformed")


SHOP_DAILY_PAYMENTS_SQL = PAYMENT_FIELDS_SQL + """
SELECT shop_id, day, count(*)::BIGINT AS pay_count FROM pay GROUP BY shop_id, day
"""


def run_shop_daily_payments(pay_log_df: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Batch job: write ``shop_id day<TAB>pay_count`` lines, quarantine malformed lines, and return the counts."""
    parsed = records.parse_payments(pay_log_df)
    records.rejected(parsed, ["line_id", "line"]).write.parquet(quarantine_path)
    counts = stored(daily_counts(records.accepted(parsed)), "shop-daily-payments")
    write_pairs(counts, ["shop_id", "day"], "pay_count", out_path)
    return counts


def shop_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct paying users and payment count per shop and day."""
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "day")
    return pay.groupBy("shop_id", "day").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("pay_count")
    )


SHOP_DAILY_DISTINCT_USERS_SQL = PAYMENT_FIELDS_SQL + """
SELECT shop_id, day, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS pay_count
FROM pay GROUP BY shop_id, day
"""


def shop_daily_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per shop and day, from sketches that stay small however busy a shop is.

    With 2^14 buckets the standard error is about 0.6%, and small groups are counted exactly.
    """
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "day")
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14)))
    return pay.groupBy("shop_id", "day").agg(users.cast("double").alias("users_est"))


def top_shops_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shops with most payments each day; ties by shop id in byte order."""
    daily = daily_counts(payments(pay_log(spark, tables_dir)).select("shop_id", "day"))
    ranked = top_k_per_group(daily, ["day"], [F.col("pay_count").desc(), F.col("shop_id").asc()], k)
    return ranked.select("day", "rank", "shop_id", "pay_count")


TOP_SHOPS_PER_DAY_SQL = PAYMENT_FIELDS_SQL + """, daily AS (
  SELECT shop_id, day, count(*)::BIGINT AS pay_count FROM pay GROUP BY shop_id, day
), ranked AS (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY pay_count DESC, shop_id ASC)::INTEGER AS rank,
         shop_id, pay_count FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
"""


def shop_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: payments, distinct users, active days, first and last day (byte order).

    Days and users are counted apart. Two distinct counts in one aggregation would copy every payment.
    """
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "day")
    per_shop = daily_counts(pay).groupBy("shop_id").agg(
        F.sum("pay_count").cast("bigint").alias("pay_count"),
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    users = pay.select("shop_id", "user_id").distinct().groupBy("shop_id").agg(F.count(F.lit(1)).alias("users"))
    return per_shop.join(users, "shop_id").select("shop_id", "pay_count", "users", "days", "first_day", "last_day")


SHOP_PAYMENT_SUMMARY_SQL = PAYMENT_FIELDS_SQL + """
SELECT shop_id, count(*)::BIGINT AS pay_count, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT day)::BIGINT AS days, min(day) AS first_day, max(day) AS last_day
FROM pay GROUP BY shop_id
"""


def payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per shop and day, per shop, and overall in one result.

    The raw lines are aggregated once to (shop, day); the rollup then runs over those few rows.
    """
    daily = daily_counts(payments(pay_log(spark, tables_dir)).select("shop_id", "day"))
    rolled = daily.rollup("shop_id", "day").agg(
        F.sum("pay_count").cast("bigint").alias("pay_count"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "shop_day").when(F.col("_g") == 1, "shop").otherwise("all")
    return rolled.select(level.alias("level"), "shop_id", "day", "pay_count")


PAYMENT_ROLLUP_SQL = PAYMENT_FIELDS_SQL + """
SELECT 'shop_day' AS level, shop_id, day, count(*)::BIGINT AS pay_count FROM pay GROUP BY shop_id, day
UNION ALL SELECT 'shop', shop_id, NULL, count(*)::BIGINT FROM pay GROUP BY shop_id
UNION ALL SELECT 'all', NULL, NULL, count(*)::BIGINT FROM pay
"""


def shop_weekly_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per shop and calendar week (weeks start on Monday); invalid dates are skipped."""
    pay = payments_min_fields(pay_log(spark, tables_dir)).select("shop_id", "time")
    d = strict_date(F.substring("time", 1, 10))
    dated = pay.select("shop_id", d.alias("d")).where(F.col("d").isNotNull())
    monday = F.date_sub(F.col("d"), (F.dayofweek("d") + 5) % 7)
    return dated.groupBy("shop_id", monday.alias("week_start")).agg(F.count(F.lit(1)).alias("pay_count"))


SHOP_WEEKLY_PAYMENTS_SQL = """
WITH split AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log),
dated AS (
  SELECT f[2] AS shop_id, try_strptime(substring(f[3], 1, 10), '%Y-%m-%d')::DATE AS d
  FROM split WHERE len(f) >= 3 AND regexp_matches(substring(f[3], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT shop_id, (d - CAST((isodow(d) - 1) AS INTEGER)) AS week_start, count(*)::BIGINT AS pay_count
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2
"""


def shop_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per shop and hour of day, from strictly parsed event times."""
    pay = with_event_time(payments_min_fields(pay_log(spark, tables_dir)).select("shop_id", "time"))
    timed = pay.where(F.col("event_time").isNotNull())
    return timed.groupBy("shop_id", F.hour("event_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("pay_count")
    )


def repeat_customers_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: distinct users, and how many of them paid on two or more different days.

    A user has two distinct days exactly when their first and last day differ, so one
    (shop, user) aggregation with min/max replaces a distinct count of days.
    """
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "day")
    per_user = pay.groupBy("shop_id", "user_id").agg(
        (F.min("day") != F.max("day")).alias("_repeat")
    )
    out = per_user.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_repeat")).alias("repeat_users")
    )
    return out.withColumn("repeat_share", F.col("repeat_users") / F.col("users"))


REPEAT_CUSTOMERS_PER_SHOP_SQL = PAYMENT_FIELDS_SQL + """, per_user AS (
  SELECT shop_id, user_id, count(DISTINCT day) AS days FROM pay GROUP BY shop_id, user_id
)
SELECT shop_id, count(*)::BIGINT AS users, count(*) FILTER (WHERE days >= 2)::BIGINT AS repeat_users,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS repeat_share
FROM per_user GROUP BY shop_id
"""


def user_shop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, shop): payments, active days, first and last raw time in byte order."""
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "time", "day")
    return pay.groupBy("user_id", "shop_id").agg(
        F.count(F.lit(1)).alias("pay_count"),
        F.count_distinct("day").alias("days"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


USER_SHOP_VISITS_SQL = PAYMENT_FIELDS_SQL + """
SELECT user_id, shop_id, count(*)::BIGINT AS pay_count, count(DISTINCT day)::BIGINT AS days,
       min(time) AS first_time, max(time) AS last_time
FROM pay GROUP BY user_id, shop_id
"""


def late_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: lines, lines landing more than 24 hours late, and the worst delay in hours."""
    pay = with_event_time(payments_min_fields(pay_log(spark, tables_dir)).select("time", "arrived_at"))
    timed = pay.where(F.col("event_time").isNotNull() & F.col("arrived_at").isNotNull())
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrived_at"))
    return (
        timed.withColumn("_delay", delay_us)
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("_delay") > F.lit(24 * 3600 * 1_000_000)).alias("late_lines"),
            (F.max("_delay") / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
        )
    )


def shop_day_anomalies(
    spark: SparkSession, tables_dir: str, lookback: int = 28, min_count: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Shop days whose count exceeds mean + 3 std of the shop's previous 28 calendar days.

    Only days with payments are rows; the other days of the look-back add nothing to its sum and sum of
    squares. A day counts once the shop's first payment lies a whole look-back before it.
    """
    pay = payments_min_fields(pay_log(spark, tables_dir)).select("shop_id", "time")
    d = strict_date(F.substring("time", 1, 10))
    counts = (
        pay.select("shop_id", d.alias("pay_date")).where(F.col("pay_date").isNotNull())
        .groupBy("shop_id", "pay_date").agg(F.count(F.lit(1)).alias("pay_count"))
    )
    by_day = Window.partitionBy("shop_id").orderBy(F.unix_date("pay_date"))
    before = by_day.rangeBetween(-lookback, -1)
    n = F.col("pay_count").cast("double")
    scored = (
        counts.withColumn("_first", F.min("pay_date").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_sum", F.coalesce(F.sum(n).over(before), F.lit(0.0)))
        .withColumn("_squares", F.coalesce(F.sum(n * n).over(before), F.lit(0.0)))
        .withColumn("baseline_mean", F.col("_sum") / lookback)
        # Whole numbers until the root, so equal counts have a deviation of exactly 0.
        .withColumn("baseline_std", F.sqrt(F.greatest(lookback * F.col("_squares") - F.col("_sum") * F.col("_sum"), F.lit(0.0))) / lookback)
    )
    return scored.where(
        (F.date_diff("pay_date", "_first") >= lookback)
        & (F.col("pay_count") >= min_count)
        & (F.col("pay_count") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select("shop_id", "pay_date", "pay_count", "baseline_mean", "baseline_std")


def payment_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's payments cut into sessions wherever the gap to the previous payment exceeds 30 minutes.

    Payments are first collapsed to distinct (user, event_time, shop) with a count (map-side
    combine). They are cut within each user's day. Only pieces close to midnight can go on in another
    day, so only those are brought together by user. So a busy user's days are sorted by different tasks.
    """
    pay = with_event_time(payments_min_fields(pay_log(spark, tables_dir)).select("user_id", "shop_id", "time"))
    points = (
        pay.where(F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time", "shop_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dated = points.withColumn("_day", F.to_date("event_time"))
    pieces = (
        _with_session_start(dated, ["user_id", "_day"], "event_time", "event_time", gap_seconds)
        .groupBy("user_id", "_day", F.col("session_start").alias("_from"))
        .agg(F.max("event_time").alias("_to"), F.sum("_n").alias("_n"), F.collect_set("shop_id").alias("_shops"))
    )
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    near_midnight = F.to_date(F.col("_from") - gap) != F.to_date(F.col("_to") + gap)
    whole = pieces.where(~near_midnight).select(
        "user_id",
        F.col("_from").alias("session_start"),
        F.col("_to").alias("session_end"),
        F.col("_n").alias("payments"),
        F.size("_shops").cast("bigint").alias("shops"),
    )
    joined = (
        _with_session_start(pieces.where(near_midnight), ["user_id"], "_from", "_to", gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("_to").alias("session_end"),
            F.sum("_n").cast("bigint").alias("payments"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_shops")))).cast("bigint").alias("shops"),
        )
    )
    return whole.unionByName(joined)


def _with_session_start(rows: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """``rows`` plus the ``start`` of the first row of their session; rows of a key must not overlap."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    previous = F.lag(end).over(in_order)
    opens = previous.isNull() | (F.col(start) > previous + F.make_dt_interval(secs=F.lit(gap_seconds)))
    marked = rows.withColumn("_opens", F.when(opens, F.col(start)))
    return marked.withColumn("session_start", F.max("_opens").over(in_order)).drop("_opens")


def shop_sliding_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per shop in one-hour windows starting every 15 minutes.

    Payments are counted per quarter of an hour first, and only those counts are copied to the four
    windows that hold them.
    """
    pay = with_event_time(payments_min_fields(pay_log(spark, tables_dir)).select("shop_id", "time"))
    timed = pay.where(F.col("event_time").isNotNull())
    quarters = timed.groupBy("shop_id", F.window("event_time", "15 minutes").alias("quarter")).agg(F.count(F.lit(1)).alias("held"))
    starts = quarters.select("shop_id", F.col("quarter.start").alias("start"), "held")
    grouped = starts.groupBy("shop_id", F.window("start", "1 hour", "15 minutes").alias("w")).agg(F.sum("held").alias("pay_count"))
    return grouped.select(
        "shop_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pay_count"
    )


def dated_counts(pay_log_df: DataFrame) -> DataFrame:
    """(shop_id, pay_date, pay_count) over lines with a valid date; stored, as forecasts use it several times."""
    pay = payments_min_fields(pay_log_df).select("shop_id", strict_date(F.substring("time", 1, 10)).alias("pay_date"))
    counts = pay.where(F.col("pay_date").isNotNull()).groupBy("shop_id", "pay_date").agg(F.count(F.lit(1)).alias("pay_count"))
    return stored(counts, "daily-counts")


def shop_payment_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 14) -> DataFrame:
    """Each shop's daily payments, forecast for the ``horizon_days`` after the log ends."""
    return forecast_counts(dated_counts(pay_log(spark, tables_dir)), horizon_days)


def forecast_counts(counts: DataFrame, horizon_days: int, half_life_weeks: float = 4.0) -> DataFrame:
    """Seasonal forecast for the ``horizon_days`` after the last day of :func:`dated_counts`.

    The forecast for a date is the shop's mean count on that weekday over the whole log, scaled by the
    shop's recent trend (the last week's mean over the mean of all days). Days count half as much for
    every ``half_life_weeks`` that they lie back; days without payments count as zero. Only days with
    payments are stored: the weights of all days are summed once, from the calendar.
    """
    span = counts.agg(F.min("pay_date").alias("first"), F.max("pay_date").alias("last"))
    weight = F.pow(F.lit(0.5), F.date_diff("last", "pay_date") / F.lit(7 * half_life_weeks))
    calendar = (
        span.where(F.col("last").isNotNull())
        .select("last", F.explode(F.sequence("first", "last")).alias("pay_date"))
        .select("last", "pay_date", F.dayofweek("pay_date").alias("weekday"), weight.alias("weight"))
    )
    weekdays = calendar.groupBy("weekday").agg(F.sum("weight").alias("weekday_weight"))
    future = (
        calendar.groupBy("last")
        .agg(F.sum("weight").alias("all_weight"))
        .select("all_weight", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("forecast_date"))
        .withColumn("weekday", F.dayofweek("forecast_date"))
        .join(weekdays, "weekday", "left")
    )
    weighted = counts.join(F.broadcast(calendar), "pay_date")  # one row per day of the log
    recent = F.when(F.col("pay_date") > F.date_sub("last", 7), F.col("pay_count")).otherwise(0)
    per_weekday = weighted.groupBy("shop_id", "weekday").agg(
        F.sum(F.col("weight") * F.col("pay_count")).alias("held"), F.sum(recent).alias("recent")
    )
    # One row per shop with its weekdays in a map of at most seven entries.
    shops = per_weekday.groupBy("shop_id").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "held"))).alias("by_weekday"),
        F.sum("held").alias("all_held"),
        (F.sum("recent") / 7).alias("recent_mean"),
    )
    days = future.agg(F.collect_list(F.struct("forecast_date", "weekday", "weekday_weight", "all_weight")).alias("days")).first()
    if days is None or not days["days"]:
        return counts.sparkSession.createDataFrame([], "shop_id string, forecast_date date, pay_count_forecast double")
    ahead = F.array(
        *[
            F.struct(
                F.lit(d["forecast_date"]).alias("forecast_date"),
                F.lit(d["weekday"]).alias("weekday"),
                F.lit(d["weekday_weight"]).alias("weekday_weight"),
                F.lit(d["all_weight"]).alias("all_weight"),
            )
            for d in days["days"]
        ]
    )
    held = F.coalesce(F.try_element_at("by_weekday", F.col("d.weekday")), F.lit(0.0))
    weekday_mean = F.when(F.col("d.weekday_weight") > 0, held / F.col("d.weekday_weight")).otherwise(0.0)
    trend = F.col("recent_mean") / (F.col("all_held") / F.col("d.all_weight"))
    return shops.select("*", F.explode(ahead).alias("d")).select(
        "shop_id", F.col("d.forecast_date").alias("forecast_date"), (weekday_mean * trend).alias("pay_count_forecast")
    )


# ------------------------------------------------------------------ landing and de-duplication

def ingest_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every payment line, and return the typed table of the well-formed ones as it was stored."""
    return land_payments(pay_log(spark, tables_dir), fresh_database(spark, "landed_payments"))


def land_payments(pay_log_df: DataFrame, database: str) -> DataFrame:
    """Add typed payments to the table ``payments``, partitioned by day, and malformed lines to ``malformed_lines``.

    A line that has landed before is not landed again, so a run can be repeated after a stop. Returns the
    whole table of payments.
    """
    parsed = records.parse_payments(pay_log_df)
    columns = ["line_id", "user_id", "shop_id", "time", "day", "event_time", "arrived_at"]
    append_new(records.rejected(parsed, ["line_id", "line"]), f"{database}.malformed_lines", ["line_id"])
    append_new(with_event_time(records.accepted(parsed)).select(*columns), f"{database}.payments", ["line_id"], partition="day")
    return pay_log_df.sparkSession.table(f"{database}.payments").select(*columns)


# DuckDB strict timestamp of a payment's time field.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_matches(substring(time, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(substring(time, 1, 19), '%Y-%m-%d %H:%M:%S') END"
)

INGEST_PAYMENT_LINES_SQL = PAYMENT_FIELDS_SQL + f"""
SELECT line_id, user_id, shop_id, time, day, {EVENT_TIME_SQL} AS event_time, arrived_at FROM pay
"""


def dedup_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one row per distinct (user, shop, time) with its number of copies and earliest arrival."""
    pay = payments(pay_log(spark, tables_dir)).select("user_id", "shop_id", "time", "arrived_at")
    once = pay.groupBy("user_id", "shop_id", "time").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrival")
    )
    return stored(once, "deduplicated-payments")


DEDUP_PAYMENTS_SQL = PAYMENT_FIELDS_SQL + """
SELECT user_id, shop_id, time, count(*)::BIGINT AS copies, min(arrived_at) AS first_arrival
FROM pay GROUP BY user_id, shop_id, time
"""

# Payment records with three fields and a strict event time, for the time-based DuckDB SQL.
TIMED_PAYMENTS_SQL = f"""
WITH split AS (
  SELECT arrived_at, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log
), fields AS (
  SELECT arrived_at, f[1] AS user_id, f[2] AS shop_id, f[3] AS time FROM split WHERE len(f) >= 3
), timed AS (
  SELECT *, {EVENT_TIME_SQL} AS event_time FROM fields
), tp AS (SELECT * FROM timed WHERE event_time IS NOT NULL)
"""

SHOP_HOURLY_PROFILE_SQL = TIMED_PAYMENTS_SQL + """
SELECT shop_id, hour(event_time)::INTEGER AS hour, count(*)::BIGINT AS pay_count FROM tp GROUP BY 1, 2
"""

LATE_PAYMENT_REPORT_SQL = TIMED_PAYMENTS_SQL + """
SELECT event_time::DATE AS event_date, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 86400000000)::BIGINT AS late_lines,
       max(epoch_us(arrived_at) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM tp WHERE arrived_at IS NOT NULL GROUP BY 1
"""

PAYMENT_SESSIONS_SQL = TIMED_PAYMENTS_SQL + """, o AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM tp
), g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS payments, count(DISTINCT shop_id)::BIGINT AS shops
FROM g GROUP BY user_id, sid
"""

SHOP_SLIDING_HOURLY_COUNTS_SQL = TIMED_PAYMENTS_SQL + """, w AS (
  SELECT shop_id, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
  FROM tp, (SELECT unnest([0, 1, 2, 3]) AS k)
)
SELECT shop_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS pay_count
FROM w GROUP BY 1, 2
"""

SHOP_DAY_ANOMALIES_SQL = r"""
WITH split AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log),
d AS (
  SELECT f[2] AS shop_id,
         CASE WHEN regexp_matches(substring(f[3], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(substring(f[3], 1, 10), '%Y-%m-%d')::DATE END AS pay_date
  FROM split WHERE len(f) >= 3
), c AS (SELECT shop_id, pay_date, count(*) AS n FROM d WHERE pay_date IS NOT NULL GROUP BY ALL),
span AS (SELECT shop_id, min(pay_date) AS lo, max(pay_date) AS hi FROM c GROUP BY shop_id),
cal AS (SELECT shop_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS pay_date FROM span),
dense AS (SELECT cal.shop_id, cal.pay_date, coalesce(c.n, 0) AS pay_count FROM cal LEFT JOIN c USING (shop_id, pay_date)),
w AS (
  SELECT *, count(*) OVER w28 AS k, avg(pay_count) OVER w28 AS baseline_mean, stddev_pop(pay_count) OVER w28 AS baseline_std
  FROM dense WINDOW w28 AS (PARTITION BY shop_id ORDER BY pay_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT shop_id, pay_date, pay_count::BIGINT AS pay_count, baseline_mean, baseline_std FROM w
WHERE k = 28 AND pay_count >= 10 AND pay_count > baseline_mean + 3 * baseline_std
"""
