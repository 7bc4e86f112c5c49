"""Puts and deletes in one call order, and the history that puts leave behind.

Neither job loops over requests. A cell's state after all requests follows from three numbers: the last
put to it, and the last delete that covers it, be it of the cell, of its family or of its whole row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.operators.running import running_sum
from cellar.plans.cell_reads import CELL_COLUMNS, KEY, cells
from cellar.plans.cell_writes import ROSTER_FAMILIES, classify_puts, distinct_requests, put_requests, roster_catalog, winning_puts
from cellar.session import read_table, stored

_REQUEST = ["kind", "seq", *KEY, "value", "reason"]


def classify_mutations(puts: DataFrame, deletes: DataFrame, families: list[str] | tuple[str, ...]) -> DataFrame:
    """Every distinct put and delete with ``reason`` NULL when it is valid, else why it is rejected."""
    declared = F.coalesce(F.col("family").isin(*families), F.lit(False))
    delete = F.when(F.col("family").isNotNull() & ~declared, "undeclared_family").when(
        F.col("family").isNull() & F.col("qualifier").isNotNull(), "qualifier_without_family"
    )
    puts = classify_puts(puts, families).withColumn("kind", F.lit("put"))
    deletes = distinct_requests(deletes).withColumns({"kind": F.lit("delete"), "value": F.lit(None).cast("string"), "reason": delete})
    return puts.select(*_REQUEST).unionByName(deletes.select(*_REQUEST))


def mutate(cells_df: DataFrame, requests: DataFrame) -> DataFrame:
    """The cells after the valid ``requests``, applied by ``seq``; at an equal ``seq`` the put goes first."""
    valid = requests.where("reason IS NULL")
    puts = winning_puts(valid.where("kind = 'put'"))
    state = cells_df.select(*CELL_COLUMNS).join(puts.select(*KEY, F.col("value").alias("put"), "seq"), KEY, "full")
    deletes = valid.where("kind = 'delete'")
    scopes = [
        (KEY, "qualifier IS NOT NULL"),
        (["row_key", "family"], "qualifier IS NULL AND family IS NOT NULL"),
        (["row_key"], "family IS NULL"),
    ]
    for n, (key, scope) in enumerate(scopes):
        state = state.join(deletes.where(scope).groupBy(*key).agg(F.max("seq").alias(f"deleted_{n}")), key, "left")
    deleted = reduce(lambda a, b: F.greatest(a, b), [F.col(f"deleted_{n}") for n in range(len(scopes))])
    is_put = F.col("seq").isNotNull()
    lives = deleted.isNull() | F.coalesce(F.col("seq") > deleted, F.lit(False))
    return state.where(lives).select(
        *KEY, F.when(is_put, F.col("put")).otherwise(F.col("value")).alias("value"), F.when(~is_put, F.col("counter")).alias("counter")
    )


def apply_cell_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored roster table after a batch of puts and deletes; rejected requests are stored as its report."""
    catalog = roster_catalog(spark, tables_dir)
    requests = classify_mutations(
        put_requests(spark, tables_dir), read_table(spark, tables_dir, "delete_requests"), catalog.families("roster")
    )
    catalog.apply_batch(
        "roster", "mutations", change=lambda held, _: mutate(held, requests), report=lambda _: requests.where("reason IS NOT NULL")
    )
    return catalog.read("roster")


APPLY_CELL_MUTATIONS_SQL = """
WITH p AS (
  SELECT row_key, family, qualifier, max(seq) AS seq, arg_max(value, seq) AS put
  FROM put_requests WHERE family IN ('info', 'age') AND value IS NOT NULL GROUP BY ALL
), d AS (
  SELECT * FROM delete_requests
  WHERE (family IS NULL AND qualifier IS NULL) OR family IN ('info', 'age')
), c AS (
  SELECT row_key, family, qualifier, value, counter, put, seq
  FROM cells FULL OUTER JOIN p USING (row_key, family, qualifier)
), s AS (
  SELECT c.*, (SELECT max(d.seq) FROM d WHERE d.row_key = c.row_key AND coalesce(d.family, c.family) = c.family
               AND coalesce(d.qualifier, c.qualifier) = c.qualifier) AS deleted
  FROM c
)
SELECT row_key, family, qualifier, CASE WHEN seq IS NULL THEN value ELSE put END AS value,
       CASE WHEN seq IS NULL THEN counter END AS counter
FROM s WHERE deleted IS NULL OR seq > deleted
"""


# ------------------------------------------------------------------ versions

def cell_versions(cells_df: DataFrame, puts: DataFrame, families: list[str] | tuple[str, ...]) -> DataFrame:
    """Every value each cell has held, newest first; ``version`` counts from 1.

    A valid put is a version with its ``seq``, also where it repeats the value before it. What
    ``cells_df`` holds is the oldest version, with ``seq`` NULL.
    """
    valid = classify_puts(puts, families).where("reason IS NULL")
    written = valid.select(*KEY, "seq", "value", (-F.col("seq")).alias("age"), F.lit(1).alias("one"))
    # Counted in bounded windows, since one cell may get a large share of all puts.
    counted = running_sum(written, KEY, "age", "one", "version").withColumn("counter", F.lit(None).cast("bigint"))
    # What a cell held at first follows all its puts, so it needs their number only: one row a cell, before the held ones.
    put_counts = written.groupBy(*KEY).agg(F.count("*").alias("versions"))
    held = cells_df.select(*CELL_COLUMNS, F.lit(1).cast("bigint").alias("versions"), F.lit(True).alias("held"))
    puts_first = Window.partitionBy(*KEY).orderBy(F.col("held").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    first = (
        held.unionByName(put_counts, allowMissingColumns=True)
        .dropna(subset=KEY)  # a cell without its full key has no versions
        .withColumn("version", F.sum("versions").over(puts_first))
        .where("held")
        .withColumn("seq", F.lit(None).cast("bigint"))
    )
    columns = [*KEY, "version", "seq", "value", "counter"]
    return counted.select(*columns).unionByName(first.select(*columns))


def cells_before(versions: DataFrame, seq: int) -> DataFrame:
    """The table as it was before request ``seq``, from its :func:`cell_versions`."""
    known = versions.where(F.col("seq").isNull() | (F.col("seq") < seq))
    newest = known.groupBy(*KEY).agg(F.min_by(F.struct("value", "counter"), "version").alias("held"))
    return newest.select(*KEY, "held.value", "held.counter")


def cell_row_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every roster cell, as they were stored."""
    return stored(cell_versions(cells(spark, tables_dir), put_requests(spark, tables_dir), ROSTER_FAMILIES), "cell-versions")


CELL_ROW_VERSIONS_SQL = """
WITH v AS (
  SELECT DISTINCT row_key, family, qualifier, seq, value, NULL::BIGINT AS counter
  FROM put_requests WHERE family IN ('info', 'age') AND value IS NOT NULL
  UNION ALL SELECT row_key, family, qualifier, NULL, value, counter FROM cells
)
SELECT row_key, family, qualifier,
       row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC NULLS LAST)::BIGINT AS version,
       seq, value, counter FROM v
"""
