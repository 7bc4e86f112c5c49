"""Running totals per key in call order, safe when one key holds a large share of all rows.

A plain ``sum().over(partitionBy(key).orderBy(seq))`` sorts every row of a key in one task. Here
rows are first cut into buckets of ``bucket_width`` consecutive sequence numbers; the running sum
inside a ``(key, bucket)`` window touches at most ``bucket_width`` rows whatever the skew. Bucket
totals are pre-aggregated (one row per key and bucket), prefix-summed per key, and joined back as
the bucket's starting offset.

Sums are carried as DECIMAL(38,0) and checked against the signed 64-bit range, so an overflow
fails the job instead of wrapping, independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
DEFAULT_BUCKET_WIDTH = 1 << 16


def checked_long(total: Column, what: str = "counter total") -> Column:
    """Cast an exact decimal total to BIGINT, failing when it leaves the signed 64-bit range."""
    out_of_range = (total < F.lit(LONG_MIN).cast("decimal(38,0)")) | (total > F.lit(LONG_MAX).cast("decimal(38,0)"))
    return F.when(out_of_range, F.raise_error(F.lit(f"{what} outside the signed 64-bit range"))).otherwise(
        total.cast("bigint")
    )


def exact_sum(c: Column) -> Column:
    return F.sum(c.cast("decimal(38,0)"))


def running_sum(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """``df`` plus ``out_col`` = sum of ``value_col`` over rows of the same key with ``order_col`` <= this row's.

    ``order_col`` must be an integral column that is unique within a key (a call sequence number).
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    staged = df.withColumn("_bucket", bucket).withColumn("_v", F.col(value_col).cast("decimal(38,0)"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_local", F.sum("_v").over(within))
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [*keys, "_bucket"])
    return joined.withColumn(out_col, checked_long(F.col("_off") + F.col("_local"))).drop("_bucket", "_v", "_local", "_off")
