"""Stream jobs over several input files, one file per micro-batch, with a restart in between."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from cellar.streaming import jobs

PAY = "line_id bigint, file_name string, line string, arrived_at timestamp_ntz"
REQ = "seq bigint, row_key string, family string, qualifier string, amount bigint"


def write_files(spark, folder, chunks, schema):
    """Land each chunk as one Parquet file directly in ``folder`` (skipping chunks already there)."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks):
        target = os.path.join(folder, f"chunk-{i}.parquet")
        if os.path.exists(target):
            continue
        staging = tempfile.mkdtemp(prefix="stream-chunk-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
        part = [f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(staging, "t", part), target)


def test_daily_payments_stream_equals_batch_and_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    lines = ["u1,2,2016-07-02 09:00:00", "u1,2,2016-07-01 09:00:00", "bad", "u2,3,2016-07-01 10:00:00", "u1,2,2016-07-01 09:00:00"]
    rows = [(i, "f", v, None) for i, v in enumerate(lines)]
    write_files(spark, os.path.join(src, "a"), [rows[:2]], PAY)
    q = jobs.run_shop_daily_payments(spark, os.path.join(src, "a"), state, max_files_per_trigger=1)
    q.awaitTermination()
    # more lines arrive later, including a late one for an earlier day; the same checkpoint resumes
    write_files(spark, os.path.join(src, "a"), [rows[:2], rows[2:4], rows[4:]], PAY)
    q = jobs.run_shop_daily_payments(spark, os.path.join(src, "a"), state, max_files_per_trigger=1)
    q.awaitTermination()
    got = {(r.shop_id, r.day): r.pay_count for r in jobs.shop_daily_totals(spark, state).collect()}
    assert got == {("2", "2016-07-01"): 2, ("2", "2016-07-02"): 1, ("3", "2016-07-01"): 1}


def test_counter_stream_counts_each_seq_once_across_batches(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    chunks = [
        [(1, "d", "daily", "hit", 1), (2, "d", "daily", "hit", 5)],
        [(2, "d", "daily", "hit", 5), (3, "d", "daily", "pay", 0)],
        [(4, "d", "daily", "hit", -1), (1, "d", "daily", "hit", 1)],
    ]
    write_files(spark, src, chunks, REQ)
    jobs.run_counter_increments(spark, src, state, max_files_per_trigger=1).awaitTermination()
    assert [tuple(r) for r in jobs.counter_totals(spark, state).collect()] == [("d", "daily", "hit", 5)]


def test_a_lost_checkpoint_is_an_error_and_changes_nothing(spark):
    src, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    lines = [[(i, "f", f"u,2,2016-07-0{i} 09:00:00", None)] for i in (1, 2, 3)]
    write_files(spark, src, lines, PAY)
    jobs.run_shop_daily_payments(spark, src, state, max_files_per_trigger=1).awaitTermination()
    before = sorted(map(tuple, jobs.shop_daily_totals(spark, state).collect()))
    assert len(before) == 3
    os.rename(f"{state}/checkpoint", f"{state}/lost")
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        jobs.run_shop_daily_payments(spark, src, state, max_files_per_trigger=1).awaitTermination()
    assert sorted(map(tuple, jobs.shop_daily_totals(spark, state).collect())) == before


def test_a_day_is_finished_once_and_later_lines_are_dropped(spark):
    src, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    times = [["2016-07-01 09:00:00", "2016-07-01 10:00:00"], ["2016-07-01 23:59:59"], ["2016-07-09 09:00:00"], ["2016-07-01 11:00:00", "2016-07-08 11:00:00"], ["2016-07-20 09:00:00"]]
    for n in range(1, len(times) + 1):  # one file arrives at a time
        write_files(spark, src, [[(i, "f", f"u,2,{t}", None) for i, t in enumerate(chunk)] for chunk in times[:n]], PAY)
        jobs.run_shop_daily_payments_watermarked(spark, src, state).awaitTermination()
    found = sorted((str(r.day), r.pay_count) for r in jobs.finished_days(spark, state).collect())
    assert found == [("2016-07-01", 3), ("2016-07-08", 1), ("2016-07-09", 1)]
