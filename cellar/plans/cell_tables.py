"""Table management jobs over a :class:`cellar.sources.cell_catalog.CellCatalog`.

The entry points use a fresh database in the session's shared checkpoint folder for each run, so they
never touch existing tables; applications open their own database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.plans.cell_reads import CELL_COLUMNS, KEY
from cellar.session import read_table
from cellar.sources.cell_catalog import CellCatalog


def validate_snapshot(snapshot: DataFrame, families: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid cells, invalid cells with a reason) of a table snapshot.

    A cell is valid when its key columns are set, its family is declared, exactly one of value and
    counter is set, and no other snapshot row has the same key. Duplicate keys are found with one
    aggregation on the key; the key counts join back on the (unique after aggregation) key.
    """
    snap = snapshot.select(*CELL_COLUMNS)
    dup = snap.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*KEY, F.lit(True).alias("_dup"))
    tagged = snap.join(dup, KEY, "left")
    reason = (
        F.when(F.col("row_key").isNull() | F.col("family").isNull() | F.col("qualifier").isNull(), F.lit("null_key"))
        .when(~F.col("family").isin(*families), F.lit("undeclared_family"))
        .when(F.col("value").isNull() == F.col("counter").isNull(), F.lit("value_and_counter"))
        .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key"))
    )
    out = tagged.withColumn("reason", reason).drop("_dup")
    return out.where(F.col("reason").isNull()).select(*CELL_COLUMNS), out.where(F.col("reason").isNotNull())


def create_cell_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every declared table in a fresh database (twice, to show reruns change nothing)."""
    store = CellCatalog.fresh(spark)
    specs = read_table(spark, tables_dir, "table_specs")
    store.create_tables(specs)
    store.create_tables(specs)
    return store.tables()


CREATE_CELL_TABLES_SQL = """
WITH s AS (SELECT table_name, list_sort(list_distinct(families)) AS families FROM table_specs),
g AS (SELECT table_name, count(DISTINCT families) AS sets, min(families) AS families FROM s GROUP BY table_name)
SELECT table_name, families FROM g WHERE sets = 1
"""


def drop_cell_table(spark: SparkSession, tables_dir: str, table: str = "audit") -> DataFrame:
    """Create the declared tables, drop ``table`` with its data, and return the catalog left."""
    store = CellCatalog.fresh(spark)
    store.create_tables(read_table(spark, tables_dir, "table_specs"))
    store.drop_table(table)
    return store.tables()


DROP_CELL_TABLE_SQL = """
WITH s AS (SELECT table_name, list_sort(list_distinct(families)) AS families FROM table_specs),
g AS (SELECT table_name, count(DISTINCT families) AS sets, min(families) AS families FROM s GROUP BY table_name)
SELECT table_name, families FROM g WHERE sets = 1 AND table_name <> 'audit'
"""


def load_cell_snapshot(spark: SparkSession, tables_dir: str, table: str = "roster") -> DataFrame:
    """Validate the cell snapshot against the table's declared families, store it, and scan it back.

    Invalid cells are stored with their reason as the load's report.
    """
    store = CellCatalog.fresh(spark)
    store.create_tables(read_table(spark, tables_dir, "table_specs"))
    valid, invalid = validate_snapshot(read_table(spark, tables_dir, "cells"), store.families(table))
    store.apply_batch(table, "snapshot", change=lambda _, __: valid, report=lambda _: invalid)
    return store.read(table)


LOAD_CELL_SNAPSHOT_SQL = """
WITH fam AS (SELECT DISTINCT unnest(families) AS f FROM table_specs WHERE table_name = 'roster'),
k AS (SELECT row_key, family, qualifier, count(*) AS n FROM cells GROUP BY ALL)
SELECT c.row_key, c.family, c.qualifier, c.value, c.counter FROM cells c JOIN k USING (row_key, family, qualifier)
WHERE k.n = 1 AND c.family IN (SELECT f FROM fam) AND ((c.value IS NULL) <> (c.counter IS NULL))
"""
