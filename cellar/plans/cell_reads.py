"""Reads over a sparse cell table ``(row_key, family, qualifier, value, counter)``.

A **row filter** keeps or drops every cell of a row key; a **cell filter** may return part of a row.
Comparisons are on strings, which Spark orders by their UTF-8 bytes, so keys are never compared as
numbers. Cell filters are plain predicates that reach the Parquet scan (``PushedFilters``). Row
filters that depend on one tested cell per row are written as a semi or anti join against the keys
that pass or fail, so the decision is made once per row key without gathering any row's cells.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import read_table

KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "counter"]

_COMPARE: dict[str, Callable[[Column, Column], Column]] = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}


def compare(c: Column, op: str, operand: str) -> Column:
    """``c <op> operand`` for op in eq, ne, lt, le, gt, ge (byte order for strings)."""
    return _COMPARE[op](c, F.lit(operand))


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cells").select(*CELL_COLUMNS)


# ------------------------------------------------------------------ cell predicates

def columns_predicate(columns: list[tuple[str, str]] | None) -> Column:
    """Cells of the listed (family, qualifier) columns; an empty or missing list keeps every cell."""
    if not columns:
        return F.lit(True)
    pred = F.lit(False)
    for fam, qual in columns:
        pred = pred | ((F.col("family") == F.lit(fam)) & (F.col("qualifier") == F.lit(qual)))
    return pred


def row_key_matches(pattern: str) -> Column:
    """Unanchored regular-expression search in the row key; '.' also matches line breaks."""
    return F.col("row_key").rlike("(?s)" + pattern)


def row_key_contains_ci(sub: str) -> Column:
    return F.lower(F.col("row_key")).contains(sub.lower())


def value_test(op: str, operand: str) -> Column:
    """A value comparison that a counter cell (NULL value) always fails."""
    return F.coalesce(compare(F.col("value"), op, operand), F.lit(False))


# ------------------------------------------------------------------ filters

def scan_columns(df: DataFrame, columns: list[tuple[str, str]] | None) -> DataFrame:
    return df.where(columns_predicate(columns))


def cell_filter(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def column_value_filter(
    df: DataFrame, family: str, qualifier: str, op: str, operand: str, filter_if_missing: bool = False
) -> DataFrame:
    """Whole rows whose tested column passes ``op operand``; rows lacking the column pass unless
    ``filter_if_missing``. A counter cell fails the test."""
    tested = df.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if filter_if_missing:
        passing = tested.where(value_test(op, operand)).select("row_key").distinct()
        return df.join(passing, "row_key", "left_semi")
    failing = tested.where(~value_test(op, operand)).select("row_key").distinct()
    return df.join(failing, "row_key", "left_anti")


def skip_rows(df: DataFrame, passes: Column) -> DataFrame:
    """Whole rows in which every cell passes; a row with any failing cell is dropped."""
    failing = df.where(~F.coalesce(passes, F.lit(False))).select("row_key").distinct()
    return df.join(failing, "row_key", "left_anti")


def page_rows(df: DataFrame, n: int) -> DataFrame:
    """All cells of the ``n`` smallest row keys (an exact limit over the whole table)."""
    first = df.select("row_key").distinct().orderBy("row_key").limit(n)
    return df.join(first, "row_key", "left_semi")


def key_before(row_key: str, family: str, qualifier: str) -> Column:
    """Cells whose (row_key, family, qualifier) sorts before the given key, as pushable predicates."""
    rk, fa, qu = F.col("row_key"), F.col("family"), F.col("qualifier")
    return (rk < F.lit(row_key)) | (
        (rk == F.lit(row_key)) & ((fa < F.lit(family)) | ((fa == F.lit(family)) & (qu < F.lit(qualifier))))
    )


def while_match(df: DataFrame, passes: Column) -> DataFrame:
    """Cells in key order before the first failing cell (all cells when none fails).

    The first failing key is one global minimum, found with a partial aggregation that returns a
    single row; the cut is then a plain key predicate that reaches the scan.
    """
    stop = (
        df.where(~F.coalesce(passes, F.lit(False)))
        .agg(F.min(F.struct(*[F.col(k) for k in KEY])).alias("_stop"))
        .first()[0]
    )
    if stop is None:
        return df
    return df.where(key_before(stop["row_key"], stop["family"], stop["qualifier"]))


# ------------------------------------------------------------------ entry points (roster table)

def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells(spark, tables_dir)


def row_key_regex(spark: SparkSession, tables_dir: str, pattern: str = ".*911") -> DataFrame:
    """Whole rows whose key contains a match of ``pattern``."""
    return cell_filter(_roster(spark, tables_dir), row_key_matches(pattern))


def row_key_compare(spark: SparkSession, tables_dir: str, key: str = "2014212911", op: str = "gt") -> DataFrame:
    """Whole rows whose key compares ``op`` to ``key`` in byte order."""
    return cell_filter(_roster(spark, tables_dir), compare(F.col("row_key"), op, key))


def row_key_substring(spark: SparkSession, tables_dir: str, sub: str = "911") -> DataFrame:
    """Whole rows whose key contains ``sub``, ignoring case."""
    return cell_filter(_roster(spark, tables_dir), row_key_contains_ci(sub))


def family_compare(spark: SparkSession, tables_dir: str, family: str = "info", op: str = "gt") -> DataFrame:
    """Cells whose family compares ``op`` to ``family``."""
    return cell_filter(_roster(spark, tables_dir), compare(F.col("family"), op, family))


def qualifier_compare(spark: SparkSession, tables_dir: str, qualifier: str = "room", op: str = "gt") -> DataFrame:
    """Cells whose qualifier compares ``op`` to ``qualifier``."""
    return cell_filter(_roster(spark, tables_dir), compare(F.col("qualifier"), op, qualifier))


def value_compare(spark: SparkSession, tables_dir: str, value: str = "room", op: str = "gt") -> DataFrame:
    """Text cells whose value compares ``op`` to ``value``; counter cells never pass."""
    return cell_filter(_roster(spark, tables_dir), value_test(op, value))


def column_value_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose info:room equals 'east', plus rows without info:room."""
    return column_value_filter(_roster(spark, tables_dir), "info", "room", "eq", "east")


def column_value_filter_if_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose info:room exists and equals 'east'."""
    return column_value_filter(_roster(spark, tables_dir), "info", "room", "eq", "east", filter_if_missing=True)


def row_key_prefix(spark: SparkSession, tables_dir: str, prefix: str = "2014") -> DataFrame:
    """Whole rows whose key starts with ``prefix``."""
    return cell_filter(_roster(spark, tables_dir), F.col("row_key").startswith(prefix))


def inclusive_stop(spark: SparkSession, tables_dir: str, stop: str = "2014212912") -> DataFrame:
    """Whole rows whose key is at most ``stop``."""
    return cell_filter(_roster(spark, tables_dir), F.col("row_key") <= F.lit(stop))


def scan_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the cells of columns info:add and info:room."""
    return scan_columns(_roster(spark, tables_dir), [("info", "add"), ("info", "room")])


def filtered_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns info:room, info:add and age:years of rows whose key contains a match of '.*911'."""
    projected = scan_columns(_roster(spark, tables_dir), [("info", "room"), ("info", "add"), ("age", "years")])
    return cell_filter(projected, row_key_matches(".*911"))


def keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every cell, without contents."""
    return _roster(spark, tables_dir).select(*KEY)


def page_rows_query(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """All cells of the first ``n`` row keys in byte order."""
    return page_rows(_roster(spark, tables_dir), n)


def skip_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows all of whose cells have a value other than 'north' (counter cells fail)."""
    return skip_rows(_roster(spark, tables_dir), value_test("ne", "north"))


def while_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells in key order before the first cell whose value is 'north' or is a counter."""
    return while_match(_roster(spark, tables_dir), value_test("ne", "north"))


def filter_list_and(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose key starts with '2014' and whose qualifier is 'room'."""
    pred = F.col("row_key").startswith("2014") & (F.col("qualifier") == F.lit("room"))
    return cell_filter(_roster(spark, tables_dir), pred)


def filter_list_or(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose key contains a match of '.*911' or whose qualifier sorts after 'room'."""
    pred = row_key_matches(".*911") | compare(F.col("qualifier"), "gt", "room")
    return cell_filter(_roster(spark, tables_dir), pred)


def declared_families(specs: DataFrame, table: str) -> list[str]:
    """Families declared for ``table`` across its specs (a handful of catalog values)."""
    rows = (
        specs.where(F.col("table_name") == table)
        .select(F.explode("families").alias("f"))
        .distinct()
        .collect()
    )
    return sorted(r.f for r in rows)


# ------------------------------------------------------------------ nested filter lists

@dataclass(frozen=True)
class RowTest:
    """A test of a whole row, as a boolean aggregate over its cells."""

    passes: Column


@dataclass(frozen=True)
class FilterList:
    """Filters that must all pass (``operator.and_``) or of which one must (``operator.or_``)."""

    op: Callable[[Column, Column], Column]
    filters: tuple[Filter, ...]


#: A cell predicate, a row test, or any nesting of both.
Filter = Column | RowTest | FilterList


def all_of(*filters: Filter) -> FilterList:
    return FilterList(operator.and_, filters)


def any_of(*filters: Filter) -> FilterList:
    return FilterList(operator.or_, filters)


def column_value_test(family: str, qualifier: str, op: str, operand: str, filter_if_missing: bool = False) -> RowTest:
    """Rows whose tested column passes, and rows without the column unless ``filter_if_missing``."""
    tested = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    passes = F.bool_or(tested & value_test(op, operand))
    return RowTest(passes if filter_if_missing else passes | ~F.bool_or(tested))


def every_cell_test(passes: Column) -> RowTest:
    """Rows in which every cell passes."""
    return RowTest(F.bool_and(F.coalesce(passes, F.lit(False))))


def filter_cells(df: DataFrame, wanted: Filter) -> DataFrame:
    """Cells of ``df`` that pass ``wanted``.

    All row tests are computed by one aggregation per row key. Without any, the filter is a plain
    predicate that reaches the scan.
    """
    tests: list[Column] = []

    def predicate(part: Filter) -> Column:
        if isinstance(part, FilterList):
            return reduce(part.op, map(predicate, part.filters))
        if isinstance(part, RowTest):
            tests.append(part.passes.alias(f"_test{len(tests)}"))
            return F.col(f"_test{len(tests) - 1}")
        return F.coalesce(part, F.lit(False))

    passing = predicate(wanted)
    if tests:
        df = df.join(df.groupBy("row_key").agg(*tests), "row_key")
    return df.where(passing).select(*CELL_COLUMNS)


def scan_declared_columns(df: DataFrame, columns: list[tuple[str, str]], families: list[str]) -> DataFrame:
    """Cells of the listed columns; a column of a family that the table does not declare is an error."""
    unknown = sorted({family for family, _ in columns} - set(families))
    if unknown:
        raise ValueError(f"undeclared column families: {', '.join(unknown)}")
    return scan_columns(df, columns)


def filter_list_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """info:add and info:room of rows whose key contains '911', or starts with '2014' with room 'east' or none."""
    families = declared_families(read_table(spark, tables_dir, "table_specs"), "roster")
    columns = scan_declared_columns(cells(spark, tables_dir), [("info", "add"), ("info", "room")], families)
    key = F.col("row_key")
    return filter_cells(columns, any_of(key.contains("911"), all_of(key.startswith("2014"), column_value_test("info", "room", "eq", "east"))))


FILTER_LIST_NESTED_SQL = """
WITH c AS (SELECT * FROM cells WHERE family = 'info' AND qualifier IN ('add', 'room'))
SELECT row_key, family, qualifier, value, counter FROM c
WHERE contains(row_key, '911') OR (starts_with(row_key, '2014') AND NOT EXISTS (
  SELECT 1 FROM c room WHERE room.row_key = c.row_key AND room.qualifier = 'room' AND room.value IS DISTINCT FROM 'east'))
"""


def cell_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (family, qualifier): cells, text and counter cells, empty values, longest value in bytes."""
    c = _roster(spark, tables_dir)
    return c.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("value").alias("text_cells"),
        F.count("counter").alias("counter_cells"),
        F.count_if(F.col("value") == F.lit("")).alias("empty_values"),
        F.max(F.octet_length("value")).cast("bigint").alias("max_value_bytes"),
    )


# Columns of the wide roster view: (output column, family, qualifier, counter column?).
ROSTER_WIDE_COLUMNS = [
    ("info_room", "info", "room", False),
    ("info_room2", "info", "room2", False),
    ("info_add", "info", "add", False),
    ("info_status", "info", "status", False),
    ("age_years", "age", "years", False),
    ("info_logins", "info", "logins", True),
]


def pivot_rows(df: DataFrame, columns=ROSTER_WIDE_COLUMNS) -> DataFrame:
    """One wide row per row key; each listed column NULL when the row lacks that cell.

    A conditional aggregate per column (one pass, partial aggregation) rather than ``pivot``,
    which would first scan for the distinct column values.
    """
    aggs = []
    for name, fam, qual, is_counter in columns:
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        src = "counter" if is_counter else "value"
        aggs.append(F.max(F.when(hit, F.col(src))).alias(name))
    return df.groupBy("row_key").agg(*aggs)


def pivot_roster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster as one wide row per row key with its main columns."""
    return pivot_rows(_roster(spark, tables_dir))


# DuckDB SQL stating what each cell filter returns, over the ``cells`` view.
ROW_KEY_REGEX_SQL = "SELECT * FROM cells WHERE regexp_matches(row_key, '.*911', 's')"
ROW_KEY_COMPARE_SQL = "SELECT * FROM cells WHERE row_key > '2014212911'"
ROW_KEY_SUBSTRING_SQL = "SELECT * FROM cells WHERE contains(lower(row_key), '911')"
FAMILY_COMPARE_SQL = "SELECT * FROM cells WHERE family > 'info'"
QUALIFIER_COMPARE_SQL = "SELECT * FROM cells WHERE qualifier > 'room'"
VALUE_COMPARE_SQL = "SELECT * FROM cells WHERE value > 'room'"
COLUMN_VALUE_FILTER_SQL = """
SELECT * FROM cells WHERE row_key NOT IN (
  SELECT row_key FROM cells WHERE family = 'info' AND qualifier = 'room' AND (value IS NULL OR value <> 'east'))
"""
COLUMN_VALUE_FILTER_IF_MISSING_SQL = """
SELECT * FROM cells WHERE row_key IN (
  SELECT row_key FROM cells WHERE family = 'info' AND qualifier = 'room' AND value = 'east')
"""
ROW_KEY_PREFIX_SQL = "SELECT * FROM cells WHERE starts_with(row_key, '2014')"
INCLUSIVE_STOP_SQL = "SELECT * FROM cells WHERE row_key <= '2014212912'"
SCAN_COLUMNS_SQL = "SELECT * FROM cells WHERE family = 'info' AND qualifier IN ('add', 'room')"
FILTERED_SCAN_SQL = """
SELECT * FROM cells WHERE ((family = 'info' AND qualifier IN ('room', 'add')) OR (family = 'age' AND qualifier = 'years'))
  AND regexp_matches(row_key, '.*911', 's')
"""
KEYS_ONLY_SQL = "SELECT row_key, family, qualifier FROM cells"
PAGE_ROWS_SQL = """
SELECT * FROM cells WHERE row_key IN (SELECT DISTINCT row_key FROM cells ORDER BY row_key LIMIT 1000)
"""
SKIP_ROWS_SQL = """
SELECT * FROM cells WHERE row_key NOT IN (SELECT row_key FROM cells WHERE value IS NULL OR value = 'north')
"""
WHILE_MATCH_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier) AS rn FROM cells),
s AS (SELECT min(rn) AS stop FROM o WHERE value IS NULL OR value = 'north')
SELECT row_key, family, qualifier, value, counter FROM o, s WHERE s.stop IS NULL OR o.rn < s.stop
"""
FILTER_LIST_AND_SQL = "SELECT * FROM cells WHERE starts_with(row_key, '2014') AND qualifier = 'room'"
FILTER_LIST_OR_SQL = "SELECT * FROM cells WHERE regexp_matches(row_key, '.*911', 's') OR qualifier > 'room'"
CELL_COLUMN_PROFILE_SQL = """
SELECT family, qualifier, count(*)::BIGINT AS cells, count(value)::BIGINT AS text_cells,
       count(counter)::BIGINT AS counter_cells, count(*) FILTER (WHERE value = '')::BIGINT AS empty_values,
       max(octet_length(encode(value)))::BIGINT AS max_value_bytes
FROM cells GROUP BY family, qualifier
"""
PIVOT_ROSTER_ROWS_SQL = """
SELECT row_key,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'room') AS info_room,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'room2') AS info_room2,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'add') AS info_add,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'status') AS info_status,
  max(value) FILTER (WHERE family = 'age' AND qualifier = 'years') AS age_years,
  max(counter) FILTER (WHERE family = 'info' AND qualifier = 'logins') AS info_logins
FROM cells GROUP BY row_key
"""
