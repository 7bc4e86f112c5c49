"""Parsing and writing of awkward lines, made up for these tests, and forecasts from the whole history."""

from __future__ import annotations

import os
import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cellar.functions.parse import strict_date, strict_double
from cellar.plans import cell_lookups, lineage, payments, scores, sites, words
from cellar.plans.payments import land_payments, shop_payment_forecast
from cellar.session import read_table
from cellar.sources import records
from cellar.sources.appends import fresh_database
from cellar.sources.sinks import write_pairs


def test_a_final_line_break_is_not_part_of_a_number_or_date(spark):
    rows = spark.createDataFrame([("80",), ("80\r",), ("80\n",), ("2016-07-01",), ("2016-07-01\n",)], "v string")
    found = rows.select(strict_double(F.col("v")), strict_date(F.col("v"))).collect()
    assert [tuple(r) for r in found] == [(80.0, None), (None, None), (None, None), (None, date(2016, 7, 1)), (None, None)]


def test_a_name_with_a_tab_is_written_as_it_is(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_pairs(spark.createDataFrame([("a\t81 3", 4.5)], "name string, mean double"), ["name"], "mean", path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a\t81 3\t4.5"]


def log_of(spark, rows):
    folder = tempfile.mkdtemp()
    lines = [(n, "f", line, None) for n, line in enumerate(rows)]
    spark.createDataFrame(lines, "line_id long, file_name string, line string, arrived_at timestamp_ntz").write.parquet(f"{folder}/pay_log.parquet")
    return folder


def test_old_history_changes_the_forecast(spark):
    last = date(2016, 10, 31)
    recent = [f"u,s,{last - timedelta(days=d)} 10:00:00" for d in range(28)]
    old = [f"u,s,{last - timedelta(days=d)} 10:00:00" for d in range(28, 56) for _ in range(5)]
    means = [shop_payment_forecast(spark, log_of(spark, rows)).agg(F.avg("pay_count_forecast")).first()[0] for rows in (recent, recent + old)]
    assert abs(means[0] - 1) < 1e-9
    rows = shop_payment_forecast(spark, log_of(spark, recent + ["v,quiet,2016-07-04 09:00:00"])).collect()
    assert len(rows) == 28 and {r.shop_id for r in rows} == {"s", "quiet"} and all(r.pay_count_forecast >= 0 for r in rows)
    weekly = [f"u,s,{last - timedelta(days=d)} 10:00:00" for d in range(28)] + [f"u,s,{last - timedelta(days=d)} 11:00:00" for d in range(35, 84, 7)] * 9
    by_day = {r.forecast_date.weekday(): r.pay_count_forecast for r in shop_payment_forecast(spark, log_of(spark, weekly)).collect()}
    assert by_day[last.weekday()] > 2 * by_day[(last.weekday() + 1) % 7]


def test_a_landing_that_runs_again_lands_nothing_twice(spark):
    folder = log_of(spark, [f"u{i},s,2016-07-0{i % 9 + 1} 10:00:00" for i in range(500)] + ["bad"])
    lines, database = spark.read.parquet(f"{folder}/pay_log.parquet"), fresh_database(spark, "landing")
    land_payments(lines.where("line_id < 300"), database)  # as a run that was stopped half-way
    for _ in range(2):
        landed = land_payments(lines, database)
        assert landed.count() == landed.select("line_id").distinct().count() == 500
        assert [r.line_id for r in spark.table(f"{database}.malformed_lines").collect()] == [500]
    assert len(landed.inputFiles()) <= 2 * 9  # one file for each of nine days and each run that added lines


def text_lines(spark, folder):
    """The lines of a text folder, part file by part file."""
    files = sorted(f for f in os.listdir(f"{folder}/text") if f.startswith("part-"))
    return [open(f"{folder}/text/{f}", encoding="utf-8", newline="").read().split("\n")[:-1] for f in files]


@pytest.mark.parametrize(
    "job,columns,header",
    [
        (words.word_count, ["word", "count"], None),
        (scores.mean_score_by_name, ["name", "mean"], None),
        (payments.shop_daily_payments, ["shop_id", "day", "pay_count"], None),
        (lineage.grandparent_pairs, ["grandchild", "grandparent"], "grandchild\tgrandparent"),
        (sites.factory_address_join, ["factory_name", "address_name"], "factoryName\taddressName"),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_jobs_write_their_rows_as_text(spark, odd, scratch, job, columns, header):
    rows = job(spark, odd, out=scratch)
    parts = text_lines(spark, scratch)
    if header:
        assert all(part[0] == header for part in parts)
        parts = [part[1:] for part in parts]
    texts = [F.col(c).cast("string") for c in columns]
    keys = F.concat_ws("\t" if header else " ", *texts[:-1])
    expected = [r[0] for r in rows.select(F.concat_ws("\t", keys, texts[-1])).collect()]
    assert sorted(line for part in parts for line in part) == sorted(expected) and expected


@pytest.mark.parametrize("job,order,line", [(scores.score_sort, "position", ["name", "score"]), (cell_lookups.export_cells, "line_no", ["line"])], ids=["scores", "cells"])
def test_ordered_text_follows_the_numbering(spark, odd, scratch, job, order, line):
    rows = job(spark, odd, out=scratch).orderBy(order).select(F.concat_ws("\t", *[F.col(c).cast("string") for c in line]))
    written = "\n".join(text for part in text_lines(spark, scratch) for text in part)
    assert written == "\n".join(r[0] for r in rows.collect())


@pytest.mark.parametrize("job,table", [(scores.mean_score_by_name, "score_lines"), (scores.score_sort, "score_lines"), (payments.shop_daily_payments, "pay_log")], ids=["means", "sorted", "daily"])
def test_malformed_lines_are_kept_with_their_ids(spark, odd, scratch, job, table):
    job(spark, odd, out=scratch)
    lines = read_table(spark, odd, table)
    parsed = records.parse_payments(lines) if table == "pay_log" else records.parse_scores(lines)
    kept = spark.read.parquet(f"{scratch}/malformed").select("line_id", "reason")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, records.rejected(parsed, ["line_id"]).collect()), key=str)
    assert not kept.isEmpty()
