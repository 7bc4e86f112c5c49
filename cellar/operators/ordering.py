"""Order-dependent operators that stay distributed.

``number_in_order`` gives every row its 1-based position in a global order without funnelling the
data through one task: a range-partitioned sort, a per-partition row count (one small row per
partition), prefix offsets over those counts, and a broadcast of the offsets back to the rows. The
sorted data is checkpointed to the shared checkpoint folder first, so the counts and the numbered
rows come from the same materialised partitions even if executors are lost and tasks rerun.

``top_k_per_group`` ranks rows inside groups with ``row_number``; Spark plans a partial group limit
before the shuffle, so a hot group ships at most ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_in_order(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus a BIGINT column ``name`` = 1..N following ``order``; partitions stay in order."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    stable = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = stable.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded frame, so a single-partition window here is cheap.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    index = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    return (
        stable.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + index + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order columns given)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order, ranked 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one merge of at most
    ``k * partitions`` rows; the final numbering then touches only those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
