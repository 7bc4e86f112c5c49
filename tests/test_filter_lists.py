"""Nested filter lists over a few cells made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellar.plans.cell_reads import all_of, any_of, column_value_test, every_cell_test, filter_cells, scan_declared_columns


@pytest.fixture()
def table(spark):
    rows = [("a", "f", "x", "1", None), ("a", "f", "y", "2", None), ("b", "f", "y", "1", None), ("c", "f", "x", None, 1), ("c", "f", "y", "1", None)]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, counter long")


def kept(df):
    return sorted(r.row_key + r.qualifier for r in df.collect())


def test_row_and_cell_filters_nest(table):
    x_is_1 = column_value_test("f", "x", "eq", "1")
    assert kept(filter_cells(table, x_is_1)) == ["ax", "ay", "by"]
    assert kept(filter_cells(table, column_value_test("f", "x", "eq", "1", filter_if_missing=True))) == ["ax", "ay"]
    assert kept(filter_cells(table, any_of(all_of(x_is_1, F.col("qualifier") == "y"), F.col("counter") == 1))) == ["ay", "by", "cx"]
    assert kept(filter_cells(table, any_of(every_cell_test(F.col("value") == "1"), F.col("row_key") == "c"))) == ["by", "cx", "cy"]


def test_an_undeclared_family_is_an_error(table):
    with pytest.raises(ValueError, match="g"):
        scan_declared_columns(table, [("f", "x"), ("g", "x")], ["f"])
