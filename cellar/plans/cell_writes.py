"""Bulk writes to a cell table: puts, compare-and-put requests, and their reports.

Requests carry a ``seq`` call number; a batch equals its requests applied one at a time in ``seq``
order. Rows repeating a ``seq`` are retried copies of one request.

* Puts: per cell the valid put with the largest ``seq`` wins. That is a ``max_by`` aggregation on the
  cell key (partially aggregated, so a hot cell costs one row per map task), followed by a full
  outer join with the current cells on their unique key.
* Compare-and-put: a request checks one cell of its row and writes another, so later checks see
  earlier writes within the row. The requests are hash-partitioned by row key, sorted by
  (row_key, seq) inside each partition and folded in order by ``mapInPandas``, holding only the
  current row's written cells in memory. A very busy row is split where its cells are unrelated. Each request arrives with the starting state of the cell
  it checks (a join), so the fold never needs a row's other cells. The fold hands on the cell that a
  request wrote, so the outcomes alone give the final table.

Both change a table of a :class:`cellar.sources.cell_catalog.CellCatalog`, once per named batch. The entry
points start from the ``cells`` snapshot, attached where it lies to a fresh catalog.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.shipping import ship_by_value
from cellar.operators.components import connected_components
from cellar.plans.cell_reads import CELL_COLUMNS, KEY, cells, declared_families
from cellar.session import read_table, stored, table_path
from cellar.sources.cell_catalog import CellCatalog

ship_by_value(__name__)

# Declared column families of the roster table.
ROSTER_FAMILIES = ("info", "age")
PUT_COLUMNS = ["seq", "row_key", "family", "qualifier", "value"]


def put_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "put_requests")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: retried copies carry identical content, so any copy stands for all."""
    return requests.dropDuplicates(["seq"])


def classify_puts(puts: DataFrame, families: list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct put requests with ``reason`` NULL when valid, else why they are rejected."""
    reason = F.when(~F.coalesce(F.col("family").isin(*families), F.lit(False)), F.lit("undeclared_family")).when(
        F.col("value").isNull(), F.lit("null_value")
    )
    return distinct_requests(puts.select(*PUT_COLUMNS)).withColumn("reason", reason)


def winning_puts(valid_puts: DataFrame) -> DataFrame:
    """Per cell the put with the largest ``seq``: (row_key, family, qualifier, value, seq)."""
    return valid_puts.groupBy(*KEY).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def apply_puts(cells_df: DataFrame, winners: DataFrame) -> DataFrame:
    """Cells after the winning puts: created or replaced as text; other cells unchanged."""
    w = winners.select(*KEY, F.col("value").alias("_new"), F.lit(True).alias("_put"))
    merged = cells_df.select(*CELL_COLUMNS).join(w, KEY, "full")
    put = F.coalesce(F.col("_put"), F.lit(False))
    return merged.select(
        *KEY,
        F.when(put, F.col("_new")).otherwise(F.col("value")).alias("value"),
        F.when(put, F.lit(None).cast("bigint")).otherwise(F.col("counter")).alias("counter"),
    )


def upsert(cells_df: DataFrame, puts: DataFrame, families=ROSTER_FAMILIES) -> tuple[DataFrame, DataFrame]:
    """(new cells, rejected requests) for a batch of puts."""
    classified = classify_puts(puts, families)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull())
    return apply_puts(cells_df, winning_puts(valid)), rejected


def store_puts(store: CellCatalog, table: str, puts: DataFrame, batch: str) -> DataFrame:
    """Apply ``puts`` to a stored table as ``batch``; returns the stored rejects with their reasons."""
    families = store.families(table)
    return store.apply_batch(
        table,
        batch,
        change=lambda stored, _: upsert(stored, puts, families)[0],
        report=lambda stored: upsert(stored, puts, families)[1],
    )


def roster_catalog(spark: SparkSession, tables_dir: str) -> CellCatalog:
    """A fresh catalog whose table ``roster`` starts as the ``cells`` snapshot."""
    store = CellCatalog.fresh(spark)
    store.attach("roster", ROSTER_FAMILIES, table_path(tables_dir, "cells"))
    return store


def upsert_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored roster table after a batch of puts."""
    store = roster_catalog(spark, tables_dir)
    store_puts(store, "roster", put_requests(spark, tables_dir), "puts")
    return store.read("roster")


UPSERT_CELLS_SQL = """
WITH req AS (SELECT DISTINCT seq, row_key, family, qualifier, value FROM put_requests),
ok AS (SELECT * FROM req WHERE family IN ('info', 'age') AND value IS NOT NULL),
win AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value FROM ok GROUP BY ALL)
SELECT coalesce(c.row_key, w.row_key) AS row_key, coalesce(c.family, w.family) AS family,
       coalesce(c.qualifier, w.qualifier) AS qualifier,
       CASE WHEN w.row_key IS NOT NULL THEN w.value ELSE c.value END AS value,
       CASE WHEN w.row_key IS NOT NULL THEN NULL ELSE c.counter END AS counter
FROM cells c FULL OUTER JOIN win w USING (row_key, family, qualifier)
"""


def changes(cells_df: DataFrame, winners: DataFrame) -> DataFrame:
    """Cells whose content the winning puts changed, with before and after."""
    old = cells_df.select(*KEY, F.col("value").alias("old_value"), F.col("counter").alias("old_counter"), F.lit(True).alias("_had"))
    j = winners.select(*KEY, F.col("value").alias("new_value")).join(old, KEY, "left")
    had = F.coalesce(F.col("_had"), F.lit(False))
    same = had & F.col("old_value").isNotNull() & (F.col("old_value") == F.col("new_value"))
    return j.where(~same).select(
        *KEY,
        F.when(had, F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        "old_value",
        "old_counter",
        "new_value",
    )


def upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells a batch of puts inserted or actually changed."""
    classified = classify_puts(put_requests(spark, tables_dir), ROSTER_FAMILIES)
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    return changes(cells(spark, tables_dir), winning_puts(valid))


UPSERT_CHANGES_SQL = """
WITH req AS (SELECT DISTINCT seq, row_key, family, qualifier, value FROM put_requests),
ok AS (SELECT * FROM req WHERE family IN ('info', 'age') AND value IS NOT NULL),
win AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value FROM ok GROUP BY ALL)
SELECT w.row_key, w.family, w.qualifier,
       CASE WHEN c.row_key IS NULL THEN 'insert' ELSE 'update' END AS change,
       c.value AS old_value, c.counter AS old_counter, w.value AS new_value
FROM win w LEFT JOIN cells c USING (row_key, family, qualifier)
WHERE c.row_key IS NULL OR c.value IS NULL OR c.value <> w.value
"""


def put_request_rejects(spark: SparkSession, tables_dir: str, table: str = "roster") -> DataFrame:
    """Every rejected put request with its reason."""
    families = declared_families(read_table(spark, tables_dir, "table_specs"), table)
    classified = classify_puts(put_requests(spark, tables_dir), families)
    return classified.where(F.col("reason").isNotNull()).select(*PUT_COLUMNS, "reason")


PUT_REQUEST_REJECTS_SQL = """
WITH req AS (SELECT DISTINCT seq, row_key, family, qualifier, value FROM put_requests),
fam AS (SELECT DISTINCT unnest(families) AS f FROM table_specs WHERE table_name = 'roster')
SELECT seq, row_key, family, qualifier, value,
       CASE WHEN family NOT IN (SELECT f FROM fam) THEN 'undeclared_family' ELSE 'null_value' END AS reason
FROM req WHERE family NOT IN (SELECT f FROM fam) OR value IS NULL
"""


# ------------------------------------------------------------------ compare-and-put

CAS_OUT_SCHEMA = "seq long, row_key string, if_absent boolean, applied boolean, family string, qualifier string, value string"


def _fold_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply compare-and-put requests arriving sorted by (row_key, part, seq); parts of a row share no cell."""
    row = None
    written: dict[tuple[str, str], str] = {}
    for pdf in batches:
        applied = []
        for r in pdf.itertuples(index=False):
            if (r.row_key, r.part) != row:
                row, written = (r.row_key, r.part), {}
            check = (r.check_family, r.check_qualifier)
            if check in written:
                present, text = True, written[check]
            elif r.init_state == "text":
                present, text = True, r.init_value
            elif r.init_state == "counter":
                present, text = True, None
            else:
                present, text = False, None
            expected = r.expected
            if expected is None or expected == "":
                ok = (not present) or text == ""
            else:
                ok = text is not None and text == expected
            if ok:
                written[(r.family, r.qualifier)] = r.value
            applied.append(ok)
        out = pdf[["seq", "row_key", "family", "qualifier", "value"]]
        yield out.assign(if_absent=pdf["expected"].isna(), applied=applied)


BUSY_ROW_REQUESTS = 100_000


def _row_parts(requests: DataFrame, busy: int) -> DataFrame:
    """``row_key, check_family, check_qualifier, part`` for rows with over ``busy`` requests.

    Cells that a request links, by testing one and writing the other, are in the same part. Requests
    of different parts cannot affect each other.
    """
    rows = requests.groupBy("row_key").count().where(F.col("count") > busy).select("row_key")
    tested = F.to_json(F.array("row_key", "check_family", "check_qualifier"))
    written = F.to_json(F.array("row_key", "family", "qualifier"))
    cells_of = stored(requests.join(rows, "row_key", "left_semi").select("row_key", "check_family", "check_qualifier", tested.alias("a"), written.alias("b")).distinct(), "linked-cells")
    if cells_of.isEmpty():
        return cells_of.select("row_key", "check_family", "check_qualifier", F.col("a").alias("part"))
    parts = connected_components(cells_of).select(F.col("node").alias("a"), F.col("component").alias("part"))
    return cells_of.select("row_key", "check_family", "check_qualifier", "a").distinct().join(parts, "a").drop("a")


def cas_outcomes(cells_df: DataFrame, requests: DataFrame, busy: int = BUSY_ROW_REQUESTS) -> DataFrame:
    """Every compare-and-put request with ``applied``, and ``if_absent`` where it names no expected value.

    Requests apply in ``seq`` order within their row. A row with over ``busy`` requests is split where
    its requests touch unrelated cells.
    """
    c = cells_df.select(
        F.col("row_key").alias("_c_rk"),
        F.col("family").alias("_c_f"),
        F.col("qualifier").alias("_c_q"),
        F.when(F.col("counter").isNotNull(), F.lit("counter")).otherwise(F.lit("text")).alias("init_state"),
        F.col("value").alias("init_value"),
    )
    req = requests.select("seq", "row_key", "check_family", "check_qualifier", "expected", "family", "qualifier", "value")
    same_cell = (F.col("row_key") == F.col("_c_rk")) & (F.col("check_family") == F.col("_c_f")) & (F.col("check_qualifier") == F.col("_c_q"))
    staged = req.join(c, same_cell, "left").select(
        "seq", "row_key", "check_family", "check_qualifier", "expected", "family", "qualifier", "value",
        F.coalesce("init_state", F.lit("absent")).alias("init_state"), "init_value",
    )
    parted = staged.join(_row_parts(req, busy), ["row_key", "check_family", "check_qualifier"], "left").fillna("", ["part"])
    ordered = parted.repartition("row_key", "part").sortWithinPartitions("row_key", "part", "seq")
    return ordered.mapInPandas(_fold_rows, CAS_OUT_SCHEMA)


def cas_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cas_requests")


def store_conditional_puts(store: CellCatalog, table: str, requests: DataFrame, batch: str) -> DataFrame:
    """Apply compare-and-put ``requests`` to a stored table as ``batch``; returns their stored outcomes."""
    return store.apply_batch(
        table,
        batch,
        change=lambda stored, outcomes: apply_puts(stored, winning_puts(outcomes.where("applied"))),
        report=lambda stored: cas_outcomes(stored, requests),
    )


def put_if_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every compare-and-put request that names an expected value."""
    store = roster_catalog(spark, tables_dir)
    outcomes = store_conditional_puts(store, "roster", cas_requests(spark, tables_dir), "conditional-puts")
    return outcomes.where("not if_absent").select("seq", "row_key", "applied")


def put_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every compare-and-put request that demands an absent cell."""
    store = roster_catalog(spark, tables_dir)
    outcomes = store_conditional_puts(store, "roster", cas_requests(spark, tables_dir), "conditional-puts")
    return outcomes.where("if_absent").select("seq", "row_key", "applied")


def conditional_put_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored roster table after all compare-and-put requests, applied in call order."""
    store = roster_catalog(spark, tables_dir)
    store_conditional_puts(store, "roster", cas_requests(spark, tables_dir), "conditional-puts")
    return store.read("roster")
