"""Named cell tables in Spark's own catalog.

A cell table is a view over a managed table that is partitioned by family. A write saves the new cells
as another managed table, points the view to it and drops the old one, so readers never see half a
write. Table names are exact strings: case and white space count, so ``roster`` and ``Roster `` are two
tables. The view has a name that any catalog accepts; its properties hold the exact one, the families
and the last batch.

Writes are named batches. What a batch reports back, such as rejected requests, is saved as a table with
the batch's name in a column. A batch that is sent again, after a stop or by mistake, finds that table
and changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import work_path

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "counter"]
_EMPTY_VERSION = "(row_key STRING, qualifier STRING, value STRING, counter BIGINT, family STRING) USING parquet PARTITIONED BY (family)"


class NoSuchTableError(Exception):
    pass


def _safe(name: str) -> str:
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:20]


def resolve_specs(specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, conflicts): one row per exact table name with its sorted distinct families, and the
    names whose specs declare different families."""
    per_spec = specs.select("table_name", F.array_sort(F.array_distinct("families")).alias("families"))
    grouped = per_spec.groupBy("table_name").agg(F.collect_set("families").alias("sets"))
    accepted = grouped.where(F.size("sets") == 1).select("table_name", F.col("sets")[0].alias("families"))
    return accepted, grouped.where(F.size("sets") > 1).select("table_name", F.col("sets").alias("declared_families"))


class CellCatalog:
    """The cell tables of one database, which is created where it does not exist."""

    def __init__(self, spark: SparkSession, database: str, folder: str | None = None) -> None:
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{folder}'" if folder else ""))

    @classmethod
    def fresh(cls, spark: SparkSession) -> CellCatalog:
        """A new database in the session's shared folder."""
        return cls(spark, f"cells_{uuid.uuid4().hex[:12]}", work_path(spark, "cells"))

    # ---------------------------------------------------------------- names
    def _view(self, table: str) -> str:
        return f"{self.database}.cells_{_safe(table)}"

    def _report(self, table: str, batch: str) -> str:
        return f"{self._view(table)}_report_{_safe(batch)}"

    def _properties(self, view: str) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}

    def _known(self, table: str) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self._view(table)):
            raise NoSuchTableError(table)
        return self._properties(self._view(table))

    def _point(self, view: str, source: str, columns: Iterable[str], **properties: str) -> None:
        held = ", ".join(f"'{k}' = '{self._quoted(v)}'" for k, v in properties.items())
        shown = ", ".join(columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({held}) AS SELECT {shown} FROM {source}")

    @staticmethod
    def _quoted(text: str) -> str:
        return text.replace("\\", "\\\\").replace("'", "\\'")

    def _show_cells(self, table: str, source: str, families: list[str], version: str = "", **batch: str) -> None:
        # A partition of the empty family reads back as NULL, which no family can be.
        columns = ["row_key", "coalesce(family, '') AS family", "qualifier", "value", "counter"]
        self._point(self._view(table), source, columns, cell_table=table, families=json.dumps(families), version=version, **batch)

    # ---------------------------------------------------------------- tables
    def create_tables(self, specs: DataFrame) -> DataFrame:
        """Create every declared table that does not exist yet; existing ones stay as they are.

        Names whose specs contradict each other are not created. They are stored, and returned.
        """
        accepted, conflicts = resolve_specs(specs)
        for spec in accepted.collect():  # one row per declared table
            if not self.spark.catalog.tableExists(self._view(spec.table_name)):
                version = f"{self._view(spec.table_name)}_{uuid.uuid4().hex[:12]}"
                self.spark.sql(f"CREATE TABLE {version} {_EMPTY_VERSION}")
                self._show_cells(spec.table_name, version, list(spec.families), version)
        found = f"{self.database}.conflicting_specs_{uuid.uuid4().hex[:12]}"
        conflicts.write.saveAsTable(found)
        return self.spark.table(found)

    def attach(self, table: str, families: Iterable[str], path: str) -> None:
        """Add a table whose cells already lie in Parquet files at ``path``; they are never changed there."""
        self._show_cells(table, f"parquet.`{path}`", list(families))

    def tables(self) -> DataFrame:
        """(table_name, families) of every table."""
        views = [t.name for t in self.spark.catalog.listTables(self.database) if t.tableType == "VIEW"]
        held = [self._properties(f"{self.database}.{view}") for view in views]
        rows = [(p["cell_table"], json.loads(p["families"])) for p in held if "families" in p]
        return self.spark.createDataFrame(rows, "table_name string, families array<string>")

    def families(self, table: str) -> list[str]:
        return json.loads(self._known(table)["families"])

    def drop_table(self, table: str) -> None:
        """Remove a table with its cells and reports; a missing table is an error."""
        self._known(table)
        prefix = self._view(table).split(".")[1]
        for found in self.spark.catalog.listTables(self.database):
            if found.name.startswith(prefix):
                self.spark.sql(f"DROP {'VIEW' if found.tableType == 'VIEW' else 'TABLE'} {self.database}.{found.name}")

    # ---------------------------------------------------------------- cells
    def read(self, table: str) -> DataFrame:
        self._known(table)
        return self.spark.table(self._view(table))

    def replace(self, table: str, cells: DataFrame, **batch: str) -> None:
        """Store ``cells`` as the new contents of ``table``."""
        held = self._known(table)
        version = f"{self._view(table)}_{uuid.uuid4().hex[:12]}"
        # Files sorted by key let a scan skip row groups; the full key splits any busy row.
        ordered = cells.select(*CELL_COLUMNS).repartitionByRange("family", "row_key", "qualifier")
        ordered.sortWithinPartitions("family", "row_key", "qualifier").write.partitionBy("family").saveAsTable(version)
        self._show_cells(table, version, json.loads(held["families"]), version, **batch)
        if held["version"]:
            self.spark.sql(f"DROP TABLE {held['version']}")

    def apply_batch(
        self,
        table: str,
        batch: str,
        change: Callable[[DataFrame, DataFrame], DataFrame],
        report: Callable[[DataFrame], DataFrame] = lambda cells: cells.limit(0),
    ) -> DataFrame:
        """Change ``table`` by one named batch of requests, once, and return the batch's stored report.

        ``report(cells)`` is what the requests give back, such as rejected puts or new totals. It is stored
        first, and ``change(cells, report)`` then gives the table's new cells.
        """
        told, held = self._report(table, batch), self._known(table)
        if not self.spark.catalog.tableExists(told):
            if held.get("batch") != batch:  # else a run stopped after it had stored the cells
                saved = f"{told}_{uuid.uuid4().hex[:12]}"
                report(self.read(table)).withColumn("batch", F.lit(batch)).write.saveAsTable(saved)
                self.replace(table, change(self.read(table), self.spark.table(saved).drop("batch")), batch=batch, report=saved)
                held = self._known(table)
            self._point(told, held["report"], ["*"], batch=batch)
        return self.spark.table(told).drop("batch")
