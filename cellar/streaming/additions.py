"""What a stream adds to its result, one Parquet partition per micro-batch.

A batch stores only what it adds, such as its counts, so its cost does not grow with the result. Readers
combine the batches: counts are summed, and of two puts to a cell the later one counts. After a restart,
Spark repeats at most the last batch, which replaces its own partition, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LostCheckpointError(Exception):
    """A stream starts over although its result holds later batches."""


class Additions:
    """The stored batches below ``root``, with columns ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._last = self.read(with_batch=True).agg(F.max("batch")).first()[0]

    def read(self, with_batch: bool = False) -> DataFrame:
        full = f"{self.schema}, batch bigint"
        try:
            found = self.spark.read.schema(full).parquet(self.root)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found = self.spark.createDataFrame([], full)
        return found if with_batch else found.drop("batch")

    def add(self, batch_id: int, rows: DataFrame) -> None:
        if self._last is not None and batch_id < self._last:
            raise LostCheckpointError(f"{self.root} holds batch {self._last}, but the stream is at {batch_id}: its checkpoint was lost")
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        self._last = batch_id
