"""Batched keyed lookups and ordered export over a cell table.

Lookups are joins between a request frame and the cells: there is no index, the join is the
lookup. Adaptive execution splits the requests for a row key that is asked for very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.ordering import number_in_order
from cellar.plans.cell_reads import KEY, cells
from cellar.session import read_table, work_path

REQUEST_COLUMNS = ["req_id", "batch_id", "pos"]
ANSWER_COLUMNS = REQUEST_COLUMNS + ["row_key", "family", "qualifier", "value", "counter"]


def get_rows(requests: DataFrame, cells_df: DataFrame) -> DataFrame:
    """One row per (request, cell of the requested row); absent keys answer nothing."""
    req = requests.select(*REQUEST_COLUMNS, F.col("row_key").alias("_rk"))
    c = cells_df.select(*[F.col(k).alias(f"_c_{k}") for k in cells_df.columns])
    joined = req.join(c, F.col("_rk") == F.col("_c_row_key"))
    return joined.select(*REQUEST_COLUMNS, *[F.col(f"_c_{k}").alias(k) for k in cells_df.columns])


def get_columns(requests: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Lookups limited to one family (NULL qualifier) or one column of each requested row."""
    req = requests.select(
        *REQUEST_COLUMNS, F.col("row_key").alias("_rk"), F.col("family").alias("_fam"), F.col("qualifier").alias("_q")
    )
    c = cells_df.select(*[F.col(k).alias(f"_c_{k}") for k in cells_df.columns])
    joined = req.join(c, (F.col("_rk") == F.col("_c_row_key")) & (F.col("_fam") == F.col("_c_family")))
    hit = joined.where(F.col("_q").isNull() | (F.col("_q") == F.col("_c_qualifier")))
    return hit.select(*REQUEST_COLUMNS, *[F.col(f"_c_{k}").alias(k) for k in cells_df.columns])


def get_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "get_requests")


def multi_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer whole-row lookups (requests without a family) in request order (``pos``)."""
    req = get_requests(spark, tables_dir).where(F.col("family").isNull())
    return get_rows(req, cells(spark, tables_dir)).select(*ANSWER_COLUMNS)


MULTI_GET_SQL = """
SELECT r.req_id, r.batch_id, r.pos, c.row_key, c.family, c.qualifier, c.value, c.counter
FROM get_requests r JOIN cells c ON r.row_key = c.row_key WHERE r.family IS NULL
"""


def multi_get_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer lookups of one family or one column of each requested row."""
    req = get_requests(spark, tables_dir).where(F.col("family").isNotNull())
    return get_columns(req, cells(spark, tables_dir)).select(*ANSWER_COLUMNS)


MULTI_GET_COLUMNS_SQL = """
SELECT r.req_id, r.batch_id, r.pos, c.row_key, c.family, c.qualifier, c.value, c.counter
FROM get_requests r JOIN cells c ON r.row_key = c.row_key AND r.family = c.family
WHERE r.family IS NOT NULL AND (r.qualifier IS NULL OR r.qualifier = c.qualifier)
"""


def cell_lines(cells_df: DataFrame) -> DataFrame:
    """``row_key family qualifier content`` per cell; content is the value or the counter in decimal."""
    content = F.coalesce(F.col("value"), F.col("counter").cast("string"))
    return cells_df.select(*KEY, F.concat_ws(" ", *[F.col(k) for k in KEY], content).alias("line"))


def export_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every cell rendered as one line, numbered in key order; also written to ``<out>/text``."""
    return run_export_cells(cells(spark, tables_dir), f"{out or work_path(spark, 'exported-cells')}/text")


EXPORT_CELLS_SQL = """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier)::BIGINT AS line_no,
       concat_ws(' ', row_key, family, qualifier, coalesce(value, CAST(counter AS VARCHAR))) AS line
FROM cells
"""


def run_export_cells(cells_df: DataFrame, out_path: str) -> DataFrame:
    """Write the cell lines as text whose part files, read in name order, are in key order; returns them numbered."""
    numbered = number_in_order(cell_lines(cells_df), list(KEY), "line_no")
    numbered.select("line").write.text(out_path)
    return numbered.select("line_no", "line")
