"""Laws of the shop analyses. The small logs are made up for these tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cellar.plans import shops
from cellar.plans.payments import dated_counts, pay_log
from cellar.session import read_table
from cellar.sources.records import payments


def test_retention_laws(spark, sf001):
    rows = shops.shop_retention_cohorts(spark, sf001).collect()
    assert all(r.pay_week >= r.cohort_week and r.users <= r.cohort_users for r in rows)
    own = [r for r in rows if r.pay_week == r.cohort_week]
    assert all(r.users == r.cohort_users for r in own) and len(own) == len({r.cohort_week for r in rows})


def test_changed_test_days_do_not_change_the_forecast(spark, sf001):
    counts = dated_counts(pay_log(spark, sf001))
    last = counts.agg(F.max("pay_date")).first()[0]
    tested = {(r.shop_id, r.pay_date): r for r in shops.backtest_forecast(counts).collect()}
    held = {(r.shop_id, r.pay_date): r.pay_count for r in counts.collect()}
    start = last - timedelta(days=13)
    known = {shop for shop, day in held if day < start}
    assert set(tested) == {(shop, start + timedelta(days=n)) for shop in known for n in range(14)}
    for (shop, day), r in tested.items():
        week_before = day - timedelta(days=7 if day < start + timedelta(days=7) else 14)
        assert (r.actual, r.baseline) == (held.get((shop, day), 0), held.get((shop, week_before), 0)) and r.forecast >= 0
    doubled = F.when(F.col("pay_date") >= start, F.col("pay_count") * 2 + 5).otherwise(F.col("pay_count"))
    changed = shops.backtest_forecast(counts.withColumn("pay_count", doubled)).collect()
    assert all(abs(r.forecast - tested[r.shop_id, r.pay_date].forecast) < 1e-9 for r in changed)
    errors = shops.forecast_errors(spark.createDataFrame(list(tested.values()))).first()
    assert errors.shop_days == len(tested)
    assert abs(errors.baseline_error * len(tested) - sum(abs(r.baseline - r.actual) for r in tested.values())) < 1e-6


def test_a_steady_shop_is_forecast_closely(spark):
    days = [(("s", date(2024, 1, 1) + timedelta(days=n), 10 + 5 * (n % 7 == 5))) for n in range(70)]
    tested = shops.backtest_forecast(spark.createDataFrame(days, "shop_id string, pay_date date, pay_count bigint"))
    assert all(abs(r.forecast - r.actual) < 0.05 * r.actual and r.baseline == r.actual for r in tested.collect())


def test_everyone_gets_new_shops(spark, sf001):
    found = defaultdict(list)
    for r in shops.shop_recommendations(spark, f"{sf001.rsplit('/', 1)[0]}/sf0.001").collect():
        found[r.user_id].append((r["rank"], r.shop_id, r.score))
    pay = payments(read_table(spark, f"{sf001.rsplit('/', 1)[0]}/sf0.001", "pay_log"))
    known = defaultdict(set)
    for r in pay.select("user_id", "shop_id").distinct().collect():
        known[r.user_id].add(r.shop_id)
    all_shops = set().union(*known.values())
    assert set(found) == set(known)
    for user, rows in found.items():
        rows.sort()
        assert [n for n, *_ in rows] == list(range(1, min(10, len(all_shops - known[user])) + 1))
        assert len({s for _, s, _ in rows}) == len(rows) and not {s for _, s, _ in rows} & known[user]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_recommendations_learn_who_pays_where(spark):
    """Two groups of users who each pay at their own ten shops, and rarely elsewhere."""
    visits = [(u, 20 * (u % 2) + (u * 7 + n * 3) % 12, 1 + n % 3) for u in range(1, 201) for n in range(8)]
    table = spark.createDataFrame(visits, "user int, shop int, payments bigint").dropDuplicates(["user", "shop"])
    hits = {r.method: r.hits / r.held_back for r in shops.recommendation_quality(table, k=4).collect()}
    assert hits["learned"] > 0.8 > hits["most visited"]


def test_only_the_best_new_shops_leave_a_block(monkeypatch):
    """However many shops a user knows, no more than ``k`` others are sent on; of equal ones the first."""
    monkeypatch.setattr(shops, "SCORES_AT_ONCE", 100)
    known = [list(range(0, n, 2)) + [999] for n in range(40)]
    tastes, offers = np.arange(40.0), np.arange(40) % 7.0
    users = pa.table({"user": pa.array(range(40), pa.int32()), "known": pa.array(known, pa.list_(pa.int32())), "features": [[t] for t in tastes]})
    block = pa.table({"shop": pa.array(range(39, -1, -1), pa.int32()), "features": [[o] for o in offers[::-1]]})
    for k in (3, 25, 60):
        found = [(r["user"], r["shop"], r["score"]) for r in shops._best_of_block(users, block, k).to_pylist()]
        new = [sorted((-t * offers[s], s) for s in range(40) if s not in known[u]) for u, t in enumerate(tastes)]
        assert found == [(u, s, -score) for u, best in enumerate(new) for score, s in best[:k]]


def test_recommendations_do_not_depend_on_the_blocks(spark, monkeypatch):
    visits = spark.createDataFrame([(u, (u * n) % 30, 1) for u in range(1, 50) for n in range(1, 6)], "user int, shop int, payments bigint").distinct()
    whole = sorted(shops.popular_recommendations(visits, 4).collect())
    monkeypatch.setattr(shops, "USERS_PER_BLOCK", 7)
    monkeypatch.setattr(shops, "SHOPS_PER_BLOCK", 8)
    assert sorted(shops.popular_recommendations(visits, 4).collect()) == whole and len(whole) == 49 * 4
