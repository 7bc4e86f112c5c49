"""Puts and deletes against a plain loop over the requests."""

from __future__ import annotations

import pytest

from cellar.plans.cell_mutations import apply_cell_mutations, cell_row_versions, cell_versions, cells_before, classify_mutations, mutate
from cellar.session import read_table


def rows_of(spark, tables, name):
    return {r.seq: r for r in read_table(spark, tables, name).collect()}


def loop(spark, tables, puts, deletes):
    """The table after the requests one by one, and the rejected ones."""
    table = {(r.row_key, r.family, r.qualifier): (r.value, r.counter) for r in read_table(spark, tables, "cells").collect()}
    requests = sorted([(seq, 0, r) for seq, r in puts.items()] + [(seq, 1, r) for seq, r in deletes.items()], key=lambda r: r[:2])
    rejected = set()
    for seq, is_delete, r in requests:
        family_given = r.family is not None
        if (family_given or not is_delete) and r.family not in ("info", "age"):
            rejected.add((seq, is_delete))
        elif not is_delete and r.value is None or is_delete and not family_given and r.qualifier is not None:
            rejected.add((seq, is_delete))
        elif not is_delete:
            table[r.row_key, r.family, r.qualifier] = (r.value, None)
        elif r.qualifier is not None:
            table.pop((r.row_key, r.family, r.qualifier), None)
        else:
            for key in [k for k in table if k[0] == r.row_key and r.family in (None, k[1])]:
                del table[key]
    return table, rejected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_mutations_equal_a_plain_loop(spark, sf001, which):
    tables = f"{sf001.rsplit('/', 1)[0]}/{which}"
    puts, deletes = rows_of(spark, tables, "put_requests"), rows_of(spark, tables, "delete_requests")
    expected, rejected = loop(spark, tables, puts, deletes)
    after = apply_cell_mutations(spark, tables)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in after.collect()} == expected
    requests = classify_mutations(*[read_table(spark, tables, t) for t in ("put_requests", "delete_requests")], ["info", "age"])
    assert {(r.seq, int(r.kind == "delete")) for r in requests.where("reason is not null").collect()} == rejected
    again = mutate(after, requests)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in again.collect()} == expected


def test_a_put_goes_before_a_delete_of_the_same_number(spark):
    """Made-up requests that share their numbers."""
    cells = spark.createDataFrame([("r", "info", "a", "old", None), ("r", "age", "b", None, 3)], "row_key string, family string, qualifier string, value string, counter long")
    request = "seq long, row_key string, family string, qualifier string"
    puts = spark.createDataFrame([(5, "r", "info", "a", "x"), (7, "r", "info", "c", "y"), (9, "r", None, "d", "z")], f"{request}, value string")
    deletes = spark.createDataFrame([(5, "r", "info", None), (6, "r", None, "a")], request)
    requests = classify_mutations(puts, deletes, ["info", "age"])
    assert sorted(tuple(r) for r in mutate(cells, requests).collect()) == [("r", "age", "b", None, 3), ("r", "info", "c", "y", None)]


def test_versions_give_the_table_before_any_request(spark, sf001):
    tables = f"{sf001.rsplit('/', 1)[0]}/sf0.001"
    versions = cell_row_versions(spark, tables)
    puts = rows_of(spark, tables, "put_requests")
    numbers = sorted(puts)
    for seq in (numbers[0], numbers[len(numbers) // 2], numbers[-1] + 1):
        expected, _ = loop(spark, tables, {s: r for s, r in puts.items() if s < seq}, {})
        assert {tuple(r)[:3]: tuple(r)[3:] for r in cells_before(versions, seq).collect()} == expected


def test_versions_of_odd_rows(spark):
    """Made-up cells that come twice or lack a part of their key, and a put without a number."""
    cell = "row_key string, family string, qualifier string"
    cells = [("r", "info", "a", "old", None), ("r", "info", "a", "old", None), ("r", "age", "b", None, 3), (None, "info", "a", "lost", None)]
    puts = [(4, "r", "info", "a", "x"), (4, "r", "info", "a", "x"), (70_000, "r", "info", "a", "y"), (5, None, "info", "a", "lost"), (None, "r", "age", "b", "z")]
    versions = cell_versions(
        spark.createDataFrame(cells, f"{cell}, value string, counter long"), spark.createDataFrame(puts, f"seq long, {cell}, value string"), ["info", "age"]
    )
    assert sorted((r.qualifier, r.version, r.seq, r.value, r.counter) for r in versions.collect()) == [
        ("a", 1, 70_000, "y", None), ("a", 2, 4, "x", None), ("a", 3, None, "old", None), ("a", 4, None, "old", None), ("b", 2, None, None, 3)
    ]
    no_cells, no_puts = [spark.createDataFrame([], columns) for columns in (f"{cell}, value string, counter long", f"seq long, {cell}, value string")]
    assert cell_versions(no_cells, no_puts, ["info", "age"]).isEmpty()


def test_stored_cells_are_read_and_sent_once(spark, sf001):
    cells, puts = [read_table(spark, sf001, t) for t in ("cells", "put_requests")]
    plan = cell_versions(cells, puts, ["info", "age"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("cells.parquet") == 1
