"""Analyses of the people who pay: which shops share customers, and who is likely to come back."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.parse import strict_date
from cellar.plans.payments import pay_log
from cellar.session import stored
from cellar.sources.records import payments, payments_min_fields

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ shops with common customers

def shared_customers(visits: DataFrame) -> DataFrame:
    """``shop_a, shop_b, common_users, users_a, users_b, lift`` for shops with a common customer.

    ``visits`` holds ``user_id, shop_id``. Pairs are counted as they leave the join, before the next
    shuffle, so what is moved grows with the pairs of shops and not with the pairs of visits.
    """
    known = stored(visits.distinct(), "customers")
    users = known.select("user_id").distinct().count()
    sizes = known.groupBy("shop_id").agg(F.count("*").alias("users"))
    a = known.select("user_id", F.col("shop_id").alias("shop_a"))
    b = known.select("user_id", F.col("shop_id").alias("shop_b"))
    pairs = a.join(b, "user_id").where("shop_a < shop_b").groupBy("shop_a", "shop_b").agg(F.count("*").alias("common_users"))
    return (
        pairs.join(sizes.toDF("shop_a", "users_a"), "shop_a")
        .join(sizes.toDF("shop_b", "users_b"), "shop_b")
        .select("shop_a", "shop_b", "common_users", "users_a", "users_b", (F.col("common_users") / F.col("users_a") * users / F.col("users_b")).alias("lift"))
    )


def shop_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two shops, how many users pay at both, and how far that exceeds chance."""
    return shared_customers(payments(pay_log(spark, tables_dir)).select("user_id", "shop_id"))


SHOP_AFFINITY_SQL = """
WITH split AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM pay_log),
v AS (SELECT DISTINCT f[1] AS u, f[2] AS s FROM split WHERE len(f) >= 3 AND length(f[3]) >= 10),
n AS (SELECT s, count(*)::BIGINT AS users FROM v GROUP BY s),
p AS (SELECT a.s AS shop_a, b.s AS shop_b, count(*)::BIGINT AS common_users FROM v a JOIN v b ON a.u = b.u AND a.s < b.s GROUP BY ALL)
SELECT shop_a, shop_b, common_users, x.users AS users_a, y.users AS users_b,
       common_users * (SELECT count(DISTINCT u) FROM v) / (x.users * y.users) AS lift
FROM p JOIN n x ON x.s = shop_a JOIN n y ON y.s = shop_b
"""


# ------------------------------------------------------------------ returning users

PERIOD_DAYS = 14
TRAINING_PERIODS = 3
RECENT_DAYS = (7, 14, 28, 56)


def _habits(days: DataFrame, until: date) -> DataFrame:
    """Per user with a payment before ``until``: how lately, how long and how often they have paid."""
    age = F.date_diff(F.lit(until), "pay_date")
    recent = [F.log1p(F.count(F.when(age <= n, 1))).alias(f"days_in_{n}") for n in RECENT_DAYS]
    return days.where(F.col("pay_date") < F.lit(until)).groupBy("user_id").agg(
        F.min(age).alias("latest"),
        F.log(F.min(age)).alias("log_latest"),
        F.log(F.max(age)).alias("log_first"),
        F.log1p(F.count("*")).alias("log_days"),
        F.log1p(F.sum("payments")).alias("log_payments"),
        (F.count("*") / F.max(age)).alias("share_of_days"),
        *recent,
    )


def _with_outcome(days: DataFrame, start: date) -> DataFrame:
    """Habits before ``start``, and whether the user ``returned`` in the period that begins there."""
    end = start + timedelta(days=PERIOD_DAYS)
    back = days.where((F.col("pay_date") >= F.lit(start)) & (F.col("pay_date") < F.lit(end))).select("user_id").distinct()
    return _habits(days, start).join(back.withColumn("returned", F.lit(True)), "user_id", "left").fillna(False, ["returned"])


def predicted_returns(days: DataFrame) -> DataFrame:
    """``user_id, returned, probability, latest`` for the last two weeks of ``user_id, pay_date, payments``.

    A logistic regression learns from the three fortnights before, each with the habits up to its own
    start. Without an earlier fortnight to learn from, every probability is one half.
    """
    last = days.agg(F.max("pay_date")).first()[0]
    if last is None:
        return days.sparkSession.createDataFrame([], "user_id string, returned boolean, probability double, latest int")
    start = last - timedelta(days=PERIOD_DAYS - 1)
    tested = _with_outcome(days, start)
    past = days.where(F.col("pay_date") < F.lit(start))
    examples = None
    for n in range(1, TRAINING_PERIODS + 1):
        period = _with_outcome(past, start - timedelta(days=n * PERIOD_DAYS))
        examples = period if examples is None else examples.unionByName(period)
    examples = stored(examples.withColumn("label", F.col("returned").cast("double")), "return-examples")
    if examples.isEmpty():
        return tested.select("user_id", "returned", F.lit(0.5).alias("probability"), "latest")
    features = VectorAssembler(inputCols=[c for c in tested.columns if c not in ("user_id", "returned")], outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50, probabilityCol="chances").fit(features.transform(examples))
    # A model that has seen only one outcome knows only that one.
    chance = vector_to_array("chances")[1] if model.numClasses == 2 else F.lit(0.0)
    return model.transform(features.transform(tested)).select("user_id", "returned", chance.alias("probability"), "latest")


def ranking_quality(predicted: DataFrame) -> DataFrame:
    """``ranked_by, area``: how often a returning user ranks above another one, by prediction and by latest payment."""
    rows = []
    for name, order in (("probability", F.col("probability")), ("latest payment", -F.col("latest").cast("double"))):
        ranked = predicted.select(order.alias("rank"), F.col("returned").cast("double").alias("label"))
        area = BinaryClassificationEvaluator(rawPredictionCol="rank", metricName="areaUnderROC").evaluate(ranked)
        rows.append((name, area))
    return predicted.sparkSession.createDataFrame(rows, "ranked_by string, area double")


def user_return_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each earlier user pays in the log's last two weeks, and whether they did.

    How well the chances rank returning users, next to the latest payment, is stored and logged.
    """
    pay = payments_min_fields(pay_log(spark, tables_dir)).select("user_id", strict_date(F.substring("time", 1, 10)).alias("pay_date"))
    days = pay.where(F.col("pay_date").isNotNull()).groupBy("user_id", "pay_date").agg(F.count("*").alias("payments"))
    predicted = stored(predicted_returns(stored(days, "user-days")), "predicted-returns")
    if not predicted.isEmpty():
        log.info("return ranking: %s", stored(ranking_quality(predicted), "return-ranking").collect())
    return predicted.select("user_id", "returned", "probability")
