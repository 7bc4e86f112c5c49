"""Analyses of who pays where: retention, forecast quality and recommendations."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.parse import strict_date
from cellar.functions.shipping import ship_by_value
from cellar.operators.ordering import number_in_order, top_k_per_group
from cellar.plans.payments import dated_counts, forecast_counts, pay_log
from cellar.session import stored
from cellar.sources.records import payments, payments_min_fields

log = logging.getLogger(__name__)

ship_by_value(__name__)


# ------------------------------------------------------------------ retention

def retention_cohorts(visits: DataFrame) -> DataFrame:
    """``cohort_week, pay_week, users, cohort_users`` from ``user_id, pay_date``; weeks start on Monday.

    A user belongs to the cohort of the week of their first payment.
    """
    weeks = visits.select("user_id", F.date_trunc("week", "pay_date").cast("date").alias("pay_week")).distinct()
    # A window holds one user's weeks, so it stays small for the busiest user.
    first = F.min("pay_week").over(Window.partitionBy("user_id"))
    users = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "pay_week").agg(F.count("*").alias("users"))
    # Nobody of a cohort pays before its own week, and everybody does in it.
    size = F.first("users").over(Window.partitionBy("cohort_week").orderBy("pay_week"))
    return users.select("cohort_week", "pay_week", "users", size.alias("cohort_users"))


def shop_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first payment, how many users pay again in each later week."""
    pay = payments_min_fields(pay_log(spark, tables_dir))
    dated = pay.select("user_id", strict_date(F.substring("time", 1, 10)).alias("pay_date"))
    return retention_cohorts(dated.where(F.col("pay_date").isNotNull()))


SHOP_RETENTION_COHORTS_SQL = r"""
WITH split AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log),
d AS (
  SELECT f[1] AS user_id, CASE WHEN regexp_matches(substring(f[3], 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                               THEN try_strptime(substring(f[3], 1, 10), '%Y-%m-%d')::DATE END AS pay_date
  FROM split WHERE len(f) >= 3
), w AS (SELECT DISTINCT user_id, date_trunc('week', pay_date)::DATE AS pay_week FROM d WHERE pay_date IS NOT NULL),
c AS (SELECT user_id, min(pay_week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*)::BIGINT AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, pay_week, count(*)::BIGINT AS users, any_value(cohort_users) AS cohort_users
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, pay_week
"""


# ------------------------------------------------------------------ forecast quality

def backtest_forecast(counts: DataFrame, test_days: int = 14) -> DataFrame:
    """``shop_id, pay_date, actual, baseline, forecast`` on the last ``test_days`` of daily shop counts.

    The forecast learns from the days before. The baseline repeats the week before the test days.
    """
    last = counts.agg(F.max("pay_date")).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), test_days - 1)
    before = counts.where(F.col("pay_date") < start)
    known_until = before.agg(F.max("pay_date")).first()[0]
    horizon = (last - known_until).days if known_until else test_days
    ahead = forecast_counts(before, horizon).where(F.col("forecast_date") >= start)
    same_weekday = F.date_add(F.date_sub(start, 7), F.pmod(F.date_diff("forecast_date", start), F.lit(7)).cast("int"))
    rows = ahead.select("shop_id", F.col("forecast_date").alias("pay_date"), same_weekday.alias("week_before"), F.col("pay_count_forecast").alias("forecast"))
    actual = counts.withColumnRenamed("pay_count", "actual")
    baseline = before.select("shop_id", F.col("pay_date").alias("week_before"), F.col("pay_count").alias("baseline"))
    joined = rows.join(actual, ["shop_id", "pay_date"], "left").join(baseline, ["shop_id", "week_before"], "left")
    return joined.select("shop_id", "pay_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("actual", "baseline")], "forecast")


def forecast_errors(tested: DataFrame) -> DataFrame:
    """One row: mean absolute error per shop and day, and summed errors as a share of all payments."""
    columns = [F.count("*").alias("shop_days"), F.sum("actual").alias("payments")]
    for name in ("forecast", "baseline"):
        error = F.abs(F.col(name) - F.col("actual"))
        columns += [F.avg(error).alias(f"{name}_error"), (F.sum(error) / F.nullif(F.sum("actual"), F.lit(0))).alias(f"{name}_error_share")]
    return tested.agg(*columns)


def shop_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast against the log's last two weeks; overall errors are stored beside the rows and logged."""
    tested = stored(backtest_forecast(dated_counts(pay_log(spark, tables_dir))), "forecast-backtest")
    log.info("forecast errors: %s", stored(forecast_errors(tested), "forecast-errors").first())
    return tested


# ------------------------------------------------------------------ recommendations

# Few factors and strong regularisation: where users share no tastes, the ranking falls back to popularity.
RANK = 4
ITERATIONS = 6
USERS_PER_BLOCK, SHOPS_PER_BLOCK = 5_000, 100_000
SCORES_AT_ONCE = 4_000_000


def _numbered(visits: DataFrame, column: str, number: str) -> DataFrame:
    return number_in_order(visits.select(column).distinct(), [column], number).withColumn(number, F.col(number).cast("int"))


def _known_shops(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user").agg(F.collect_list("shop").alias("known"))


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(len(features), -1)


def _best_of_block(users: pa.Table, shops: pa.Table, k: int) -> pa.Table:
    """``user, shop, score`` of each user's ``k`` best shops in a block; of equal ones the first."""
    shops = shops.sort_by("shop")
    user, shop, known = users["user"].to_numpy(), shops["shop"].to_numpy(), users["known"].combine_chunks()
    owner, visited = np.repeat(np.arange(len(user)), known.value_lengths().to_numpy()), known.flatten().to_numpy()
    here = np.isin(visited, shop)
    owner, visited = owner[here], np.searchsorted(shop, visited[here])
    tastes, offers = _matrix(users["features"]), _matrix(shops["features"]).T
    found = []
    step = max(1, SCORES_AT_ONCE // len(shop))
    for start in range(0, len(user), step):
        scores = tastes[start : start + step] @ offers
        first, last = np.searchsorted(owner, [start, start + step])
        scores[owner[first:last] - start, visited[first:last]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(shop) else -np.inf
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
        order = np.lexsort((-scores[row, column], row))
        row, column = row[order], column[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[best], column[best]
        found.append((user[start + row], shop[column], scores[row, column].astype(np.float64)))
    return pa.table([np.concatenate(values) for values in zip(*found)], ["user", "shop", "score"])


def _best_new(visits: DataFrame, users: DataFrame, shops: DataFrame, k: int) -> DataFrame:
    """``user, shop, score, rank``: each user's ``k`` best shops among those that they have not visited.

    A score is the product of the ``features`` of ``user, known, features`` and ``shop, features``. Blocks of
    users meet blocks of shops, and only each user's best new ones leave a block.
    """
    user_block, shop_block = (F.floor(F.col(c) / n).alias(f"{c}s") for c, n in (("user", USERS_PER_BLOCK), ("shop", SHOPS_PER_BLOCK)))
    left = users.select("*", user_block).crossJoin(F.broadcast(visits.select(shop_block).distinct()))
    right = shops.select("*", shop_block).crossJoin(F.broadcast(visits.select(user_block).distinct()))

    def best(users: pa.Table, shops: pa.Table) -> pa.Table:
        return _best_of_block(users, shops, k)

    met = left.groupBy("users", "shops").cogroup(right.groupBy("users", "shops"))
    found = met.applyInArrow(best, "user int, shop int, score double")
    return top_k_per_group(found, ["user"], [F.col("score").desc(), F.col("shop")], k)


def learned_recommendations(visits: DataFrame, k: int) -> DataFrame:
    """``user, shop, score, rank`` from a factorisation of ``user, shop, payments`` (alternating least squares)."""
    als = ALS(rank=RANK, maxIter=ITERATIONS, implicitPrefs=True, alpha=1.0, regParam=1.0, seed=7, userCol="user", itemCol="shop", ratingCol="strength")
    model = als.fit(visits.select("user", "shop", F.log1p("payments").alias("strength")))
    users = _known_shops(visits).join(model.userFactors.toDF("user", "features"), "user")
    return _best_new(visits, users, model.itemFactors.toDF("shop", "features"), k)


def popular_recommendations(visits: DataFrame, k: int) -> DataFrame:
    """``user, shop, score, rank``: the shops with most users that a user has not visited."""
    users = _known_shops(visits).withColumn("features", F.array(F.lit(1.0)))
    return _best_new(visits, users, visits.groupBy("shop").agg(F.array(F.count("*").cast("double")).alias("features")), k)


def recommendation_quality(visits: DataFrame, k: int = 10) -> DataFrame:
    """How many held-back visits each way of recommending finds: ``method, held_back, hits``.

    A tenth of all visits is held back, drawn by hash, of users that keep another one.
    """
    held_back = F.pmod(F.xxhash64("user", "shop"), F.lit(10)) == 0
    kept = stored(visits.where(~held_back), "kept-visits")
    tested = stored(visits.where(held_back).join(kept.select("user").distinct(), "user", "left_semi").select("user", "shop"), "held-back-visits")
    rows = None
    for method, recommend in (("learned", learned_recommendations), ("most visited", popular_recommendations)):
        found = tested.join(recommend(kept, k).select("user", "shop", F.lit(1).alias("hit")), ["user", "shop"], "left")
        counted = found.agg(F.lit(method).alias("method"), F.count("*").alias("held_back"), F.count("hit").alias("hits"))
        rows = counted if rows is None else rows.unionByName(counted)
    return rows


def numbered_visits(pay: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Payments per ``user`` and ``shop`` as numbers, and the tables that give their ids back."""
    pairs = stored(pay.groupBy("user_id", "shop_id").agg(F.count("*").alias("payments")), "user-shop-visits")
    users, shops = _numbered(pairs, "user_id", "user"), _numbered(pairs, "shop_id", "shop")
    visits = pairs.join(users, "user_id").join(shops, "shop_id").select("user", "shop", "payments")
    return stored(visits, "numbered-visits"), users, shops


def shop_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``k`` shops for every user where they have never paid.

    The hit rate on held-back visits, next to that of the most visited shops, is stored and logged.
    """
    visits, users, shops = numbered_visits(payments(pay_log(spark, tables_dir)).select("user_id", "shop_id"))
    if visits.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, shop_id string, score double")
    log.info("recommendation quality: %s", stored(recommendation_quality(visits, k), "recommendation-quality").collect())
    best = learned_recommendations(visits, k)
    return best.join(users, "user").join(shops, "shop").select("user_id", "rank", "shop_id", "score")
