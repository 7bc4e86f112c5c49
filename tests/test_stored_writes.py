"""Write jobs store their result once per batch. The small tables here are made up for the tests."""

from __future__ import annotations

import os

import pytest

from cellar.plans import cell_writes, counters, scores
from cellar.sources.cell_catalog import CellCatalog, NoSuchTableError

CELLS = "row_key string, family string, qualifier string, value string, counter long"
PUTS = "seq long, row_key string, family string, qualifier string, value string"
INCREMENTS = "seq long, row_key string, family string, qualifier string, amount long"
CHECKED_PUTS = (
    "seq long, row_key string, check_family string, check_qualifier string, expected string, family string, qualifier string, value string"
)


def store_with(spark, table, families, rows):
    store = CellCatalog.fresh(spark)
    store.create_tables(spark.createDataFrame([(table, families)], "table_name string, families array<string>"))
    store.replace(table, spark.createDataFrame(rows, CELLS))
    return store


def contents(store, table):
    return sorted((tuple(r) for r in store.read(table).collect()), key=str)


def test_puts_are_stored_once_and_rejects_are_kept(spark):
    store = store_with(spark, "t", ["info", ""], [("r1", "info", "a", "old", None), ("r1", "info", "n", None, 7)])
    puts = spark.createDataFrame(
        [(1, "r1", "info", "a", "x"), (2, "r1", "info", "a", "y"), (2, "r1", "info", "a", "y"), (3, "r1", "info", "n", ""), (4, "r2", "", "q", "v"), (5, "r1", "Info", "a", "z"), (6, "r1", "info", "a", None)],
        PUTS,
    )
    rejects = cell_writes.store_puts(store, "t", puts, "monday")
    assert sorted((r.seq, r.reason) for r in rejects.collect()) == [(5, "undeclared_family"), (6, "null_value")]
    after = contents(store, "t")
    assert after == [("r1", "info", "a", "y", None), ("r1", "info", "n", "", None), ("r2", "", "q", "v", None)]
    again = CellCatalog(spark, store.database)  # as a new run after a stop would open it
    later = spark.createDataFrame([(9, "r1", "info", "a", "must not appear")], PUTS)
    assert cell_writes.store_puts(again, "t", later, "monday").count() == 2
    assert contents(again, "t") == after
    cell_writes.store_puts(again, "t", later, "tuesday")
    assert ("r1", "info", "a", "must not appear", None) in contents(store, "t")


def test_increments_add_to_stored_counters_once(spark):
    store = store_with(spark, "c", ["d"], [("r", "d", "hit", None, 5), ("r", "d", "idle", None, 0)])
    requests = spark.createDataFrame([(1, "r", "d", "hit", 2), (2, "r", "d", "hit", -7), (2, "r", "d", "hit", -7), (3, "r", "d", "new", 0)], INCREMENTS)
    for _ in range(2):
        told = counters.store_increments(store, "c", requests, "batch")
        assert sorted((r.seq, r.total) for r in told.collect()) == [(1, 7), (2, 0), (3, 0)]
        assert contents(store, "c") == [("r", "d", "hit", None, 0), ("r", "d", "idle", None, 0)]


def test_a_counter_cell_fails_every_check(spark):
    store = store_with(spark, "t", ["f"], [("r", "f", "n", None, 1)])
    requests = [(1, "r", "f", "n", None, "f", "a", "x"), (2, "r", "f", "n", "1", "f", "a", "x"), (3, "r", "f", "b", None, "f", "n", "text"), (4, "r", "f", "n", "text", "f", "a", "y")]
    told = cell_writes.store_conditional_puts(store, "t", spark.createDataFrame(requests, CHECKED_PUTS), "batch")
    assert sorted((r.seq, r.applied) for r in told.collect()) == [(1, False), (2, False), (3, True), (4, True)]
    assert contents(store, "t") == [("r", "f", "a", "y", None), ("r", "f", "n", "text", None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conditional_puts_equal_a_plain_loop(spark, request, which):
    tables = request.getfixturevalue(which)
    table = {(r.row_key, r.family, r.qualifier): (r.value, r.counter) for r in spark.read.parquet(f"{tables}/cells.parquet").collect()}
    outcomes = {}
    for r in sorted(spark.read.parquet(f"{tables}/cas_requests.parquet").collect(), key=lambda r: r.seq):
        found = table.get((r.row_key, r.check_family, r.check_qualifier), ("", None))
        applied = found == (r.expected or "", None)
        if applied:
            table[r.row_key, r.family, r.qualifier] = (r.value, None)
        outcomes[r.seq] = (applied, r.expected is None)
    for job, absent in ((cell_writes.put_if_equals, False), (cell_writes.put_if_absent, True)):
        assert {r.seq: r.applied for r in job(spark, tables).collect()} == {s: a for s, (a, none) in outcomes.items() if none == absent}
    stored = cell_writes.conditional_put_state(spark, tables).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in stored} == table


def test_a_dropped_table_is_gone_with_what_was_written(spark):
    store = store_with(spark, "t", ["f"], [("r", "f", "q", "v", None)])
    folder = os.path.dirname(os.path.dirname(store.read("t").inputFiles()[0].removeprefix("file://")))
    assert os.path.basename(os.path.dirname(store.read("t").inputFiles()[0])) == "family=f"
    CellCatalog(spark, store.database).drop_table("t")  # as a later run would
    assert not os.path.exists(folder)
    with pytest.raises(NoSuchTableError):
        store.read("t")


def test_sorted_scores_quarantine_malformed_lines(spark, scratch):
    lines = spark.createDataFrame([(1, "b 2"), (2, "a 10"), (3, "a x"), (4, "c")], "line_id long, value string")
    scores.run_score_sort(lines, f"{scratch}/out", f"{scratch}/bad")
    assert sorted(r.line_id for r in spark.read.parquet(f"{scratch}/bad").collect()) == [3, 4]
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["b\t2.0", "a\t10.0"]
