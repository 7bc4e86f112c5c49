"""Bounded training samples that do not depend on row order or on the number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def draw_rows(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are no more, drawn by the hash of ``doc_id``.

    The share to draw follows from a count of all rows.
    """
    total = rows.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    return rows if total <= size else rows.where(draw < int(size / total * (1 << 30)))


def sample_rows(rows: DataFrame, size: int, *columns: str) -> list[Row]:
    """The drawn rows' ``doc_id`` and ``columns``, in a fixed order; no others reach the driver."""
    return in_order(draw_rows(rows, size).select("doc_id", *columns))


def in_order(rows: DataFrame) -> list[Row]:
    return sorted(rows.collect(), key=lambda row: tuple(map(str, row)))
