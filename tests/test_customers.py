"""Returning users, related parents, loops and split keys. The small tables are made up for these tests."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from cellar.functions.parse import strict_date
from cellar.plans import cell_writes, customers, lineage, payments
from cellar.session import read_table, stored
from cellar.sources import records


def daily(spark, tables_dir):
    pay = records.payments(payments.pay_log(spark, tables_dir)).select("user_id", strict_date(F.substring("time", 1, 10)).alias("pay_date"))
    return pay.where("pay_date is not null").groupBy("user_id", "pay_date").agg(F.count("*").alias("payments"))


def test_payments_on_test_days_do_not_change_the_chances(spark, sf001):
    days = stored(daily(spark, sf001), "days")
    last = days.agg(F.max("pay_date")).first()[0]
    start = last - timedelta(days=13)
    found = {r.user_id: r for r in customers.predicted_returns(days).collect()}
    held = defaultdict(set)
    for r in days.collect():
        held[r.user_id].add(r.pay_date)
    assert {u: r.returned for u, r in found.items()} == {u: max(d) >= start for u, d in held.items() if min(d) < start}
    assert all(0 <= r.probability <= 1 for r in found.values())
    one_left = days.where((F.col("pay_date") < F.lit(start)) | (F.col("pay_date") == F.lit(last)))
    changed = customers.predicted_returns(one_left).collect()
    assert len(changed) == len(found) and all(abs(r.probability - found[r.user_id].probability) < 1e-6 for r in changed)


def test_short_logs_give_even_chances(spark):
    days = spark.createDataFrame([("a", "2016-07-01", 1), ("a", "2016-07-15", 1), ("b", "2016-07-01", 2)], "user_id string, d string, payments long")
    found = customers.predicted_returns(days.select("user_id", F.to_date("d").alias("pay_date"), "payments")).collect()
    assert sorted((r.user_id, r.returned, r.probability) for r in found) == [("a", True, 0.5), ("b", False, 0.5)]
    assert customers.predicted_returns(days.select("user_id", F.to_date("d").alias("pay_date"), "payments").limit(0)).count() == 0


def related(edges):
    parents = defaultdict(set)
    for child, parent in edges:
        parents[child].add(parent)

    def above(person):
        steps, now, depth = {person: 0}, {person}, 0
        while now:
            depth += 1
            now = {p for n in now for p in parents.get(n, ())} - set(steps)
            steps |= dict.fromkeys(now, depth)
        return steps

    shared = defaultdict(int)
    for group in parents.values():
        for a in group:
            for b in group:
                if a.encode() < b.encode():
                    shared[a, b] += 1
    for (a, b), children in shared.items():
        up, other = above(a), above(b)
        common = [(up[x] + other[x], x.encode()) for x in up if x in other]
        if common:
            yield a, b, children, min(common)[0], min(common)[1].decode()


def test_related_parents(spark, sf001, odd):
    for folder in (sf001, odd):
        edges = [tuple(r) for r in records.edges(read_table(spark, folder, "edge_lines")).select("child", "parent").collect()]
        assert sorted(map(tuple, lineage.related_parents(spark, folder).collect())) == sorted(related(edges))
    small = [("kid", "ann"), ("kid", "bob"), ("kid2", "ann"), ("kid2", "bob"), ("ann", "eve"), ("bob", "ann"), ("bob", "eve"), ("x", "x"), ("x", "eve")]
    found = lineage.related_couples(spark.createDataFrame(small * 2, "child string, parent string"))
    assert sorted(map(tuple, found.collect())) == sorted(related(small))


def test_loops_are_found_without_the_rest_of_the_family(spark, sf001):
    ancestors = lineage.ancestor_closure(spark, sf001).where("descendant = ancestor").select("descendant", "depth")
    assert sorted(map(tuple, lineage.ancestry_cycles(spark, sf001).collect())) == sorted(map(tuple, ancestors.collect()))
    tree = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")], "child string, parent string")
    assert lineage.edges_near_loops(tree).isEmpty()


def test_a_split_row_gives_the_same_outcomes(spark, sf001):
    cells, requests = read_table(spark, sf001, "cells"), read_table(spark, sf001, "cas_requests")
    whole = sorted(map(tuple, cell_writes.cas_outcomes(cells, requests).collect()))
    assert sorted(map(tuple, cell_writes.cas_outcomes(cells, requests, busy=3).collect())) == whole
    parts = cell_writes._row_parts(requests, 3).groupBy("row_key").agg(F.count_distinct("part").alias("parts"))
    assert parts.where("parts > 1").count() > 0


def test_sessions_run_past_midnight(spark, scratch):
    times = ["2016-07-01 23:40:00", "2016-07-01 23:55:00", "2016-07-02 00:20:00", "2016-07-02 00:51:00", "2016-07-03 00:00:00"]
    lines = [(i, f"u,{shop},{t}") for i, (t, shop) in enumerate(zip(times, "aabac"))]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{scratch}/pay_log.parquet")
    found = payments.payment_sessions(spark, scratch).orderBy("session_start").collect()
    assert [(str(r.session_start), str(r.session_end), r.payments, r.shops) for r in found] == [
        (times[0], times[2], 3, 2), (times[3], times[3], 1, 1), (times[4], times[4], 1, 1)
    ]


def test_only_sessions_near_midnight_are_brought_together_by_user(spark, scratch):
    day = ["00:30:00", "01:00:00", "12:00:00", "12:30:00", "13:00:01", "23:29:59", "23:45:00"]
    times = [f"2016-07-01 {t}" for t in day] + ["2016-07-02 00:15:00", "2016-07-02 00:45:00", "2016-07-03 00:00:00"]
    lines = [(i, f"u,{shop},{t}") for i, (t, shop) in enumerate(zip(times, "aabbbabcad"))] * 2
    spark.createDataFrame([*lines, (99, "u,a,never"), (100, None)], "line_id long, line string").write.parquet(f"{scratch}/pay_log.parquet")
    sessions = payments.payment_sessions(spark, scratch)
    assert sorted((str(r.session_start), str(r.session_end), r.payments, r.shops) for r in sessions.collect()) == [
        (times[0], times[1], 4, 1), (times[2], times[3], 4, 1), (times[4], times[4], 2, 1), (times[5], times[8], 8, 3), (times[9], times[9], 2, 1)
    ]
    plan = sessions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, \d+\).*\n(.*Project.*\n)?.*Filter", plan)
    assert "ReusedExchange" in plan  # the payments are sent once for both kinds of session
