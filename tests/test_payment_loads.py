"""Daily loads of a small payment log, made up for these tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cellar.plans.payment_loads import load_arrivals, load_gains
from cellar.sources.appends import append_new, fresh_database

SCHEMA = "line_id bigint, line string, arrived_at timestamp_ntz"
DAY = "2016-07-01"


def at(day):
    return datetime(2016, 7, day, 12)


LOG = [
    (1, f"u1,s1,{DAY} 09:00:00", at(1)),
    (2, f"u2,s1,{DAY} 09:00:00", at(1)),
    (3, f"u1,s1,{DAY} 09:00:00", at(2)),  # delivered again
    (4, f"u3,s1,{DAY} 10:00:00", at(2)),
    (5, f"u3,s1,{DAY} 10:00:00", at(2)),
    (6, "broken", at(2)),
    (7, f"u4,s1,{DAY} 11:00:00", None),
    (8, f"u2,s1,{DAY} 09:00:00", None),
]
EXPECTED = [(None, 2, 2), (1, 1, 3), (2, 1, 4)]


def gains(spark, database):
    rows = load_gains(spark.table(f"{database}.payments")).collect()
    return sorted(((r.load_date and r.load_date.day, r.new_payments, r.total_payments) for r in rows), key=str)


def test_loads_by_date_equal_one_load_and_can_run_again(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    loads = [log.where("arrived_at is null"), log.where("day(arrived_at) = 1"), log.where("day(arrived_at) = 2")]
    for plan in ([log], loads, [loads[0], loads[1], loads[1], loads[0], loads[2], log]):
        database = fresh_database(spark, "loads")
        for load in plan:
            load_arrivals(load, database)
        assert gains(spark, database) == sorted(EXPECTED, key=str)
        assert [(r.line_id, r.reason) for r in spark.table(f"{database}.malformed_lines").collect()] == [(6, "too_few_fields")]


def test_an_append_works_out_its_rows_once_and_keeps_odd_ones(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(day):
        seen.add(1)
        return day

    table = f"{fresh_database(spark, 'appends')}.days"
    append_new(spark.createDataFrame([(1, "mon"), (2, "tue"), (None, "tue")], "id long, day string"), table, ["id", "day"], partition="day")
    more = [(1, "mon"), (3, "mon"), (3, "mon"), (None, "tue"), (4, None), (5, "wed")]
    rows = spark.createDataFrame(more, "id long, day string").select("id", F.udf(counted)("day").alias("day"))
    append_new(rows, table, ["id", "day"], partition="day")
    # Rows that come twice in one append both stay, and a key with a gap equals no stored one.
    expected = [(1, "mon"), (2, "tue"), (3, "mon"), (3, "mon"), (4, None), (5, "wed"), (None, "tue"), (None, "tue")]
    assert sorted(map(tuple, spark.table(table).select("id", "day").collect()), key=str) == sorted(expected, key=str)
    assert seen.value == len(more)
    append_new(rows.where("false"), table, ["id", "day"], partition="day")
    assert spark.table(table).count() == len(expected)
