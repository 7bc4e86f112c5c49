"""Tables that grow by appends which can run again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import stored, work_path


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new database in the session's shared folder, for one run of one job."""
    database = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_path(spark, name)}'")
    return database


def append_new(rows: DataFrame, table: str, key: list[str], partition: str | None = None) -> None:
    """Add the ``rows`` whose ``key`` is not in ``table`` yet; the table is made by the first append.

    An append that runs again, also after a stop half-way, adds only what is missing. With ``partition``,
    a column that the key decides, only those stored partitions are read that the new rows name.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        held = spark.table(table)
        if partition:
            # Needed twice: for the partitions to read and for the append. Stored, so that their source is read once.
            rows = stored(rows, "rows-to-append")
            values = [r[0] for r in rows.select(partition).distinct().collect()]  # one for each folder that the rows belong to
            held = held.where(F.col(partition).isin(values))
        rows = rows.join(held.select(*key), key, "left_anti")
    if partition:
        # One file per value, but for busy values, which are split.
        rows.hint("rebalance", partition).write.partitionBy(partition).mode("append").saveAsTable(table)
    else:
        rows.write.mode("append").saveAsTable(table)
