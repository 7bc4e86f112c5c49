"""Plan checks: filters reach the Parquet scan, scans read only needed columns, aggregations are
partial before their shuffle, and Python runs only where a job needs it."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellar.plans import cell_reads, counters, lineage, payments, words
from cellar.sources import records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_filters_are_pushed_to_the_scan(spark, sf001):
    plan = plan_of(cell_reads.row_key_prefix(spark, sf001))
    assert "StringStartsWith(row_key,2014)" in plan
    plan = plan_of(cell_reads.scan_columns_query(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(family,info)" in plan


def test_payment_count_reads_one_column_and_aggregates_partially(spark, sf001):
    plan = plan_of(payments.daily_counts(records.payments(payments.pay_log(spark, sf001))))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_word_count_stays_in_the_jvm(spark, sf001):
    plan = plan_of(words.count_words(words.text_lines(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan and "partial_count" in plan


def test_counter_state_has_no_python(spark, sf001):
    plan = plan_of(counters.counter_state(spark, sf001))
    assert "Python" not in plan


def test_each_payment_line_is_split_once(spark, sf001):
    for job in (payments.late_payment_report, payments.shop_hourly_profile, payments.shop_weekly_payments):
        assert plan_of(job(spark, sf001)).count("split(line") == 1


def test_a_key_that_is_hot_on_both_sides_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    name = F.sha2(F.col("id").cast("string"), 256)
    below = spark.range(0, 3000, 1, 8).select(name.alias("child"), F.lit("hub").alias("parent"))
    above = spark.range(3000, 5000, 1, 8).select(F.lit("hub").alias("child"), name.alias("parent"))
    others = spark.range(5000, 5100, 1, 8).select(name.alias("child"), F.sha2((F.col("id") + 1).cast("string"), 256).alias("parent"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        paths = lineage.two_hop(below.union(above).union(others)).agg(F.count("*"), F.max("grandchild"), F.max("grandparent"))
        assert paths.collect()[0][0] == 3000 * 2000 + 99
        assert "SortMergeJoin(skew=true)" in plan_of(paths)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
