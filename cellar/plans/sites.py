"""Jobs over the mixed site input, where factory lines and address lines share one file set.

One scan routes every line (see :func:`cellar.sources.records.parse_site_lines`); the two record
kinds are then filtered from the same parsed frame. Address ids are strings, so '07' and '7' differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import read_table, stored, work_path
from cellar.sources import records
from cellar.sources.sinks import write_pairs_with_header

SITE_FIELDS_SQL = r"""
WITH src AS (
  SELECT line_id, value FROM site_lines WHERE NOT (contains(value, 'factoryname') OR contains(value, 'addressID'))
), routed AS (
  SELECT line_id,
    CASE WHEN regexp_matches(value, '^[0-9]+ +.+$', 's') THEN 'address'
         WHEN regexp_matches(value, '^.+? +[0-9]+$', 's') THEN 'factory' END AS kind,
    value FROM src
), typed AS (
  SELECT line_id, kind,
    CASE WHEN kind = 'address' THEN regexp_extract(value, '^([0-9]+) +(.+)$', 1, 's')
         ELSE regexp_extract(value, '^(.+?) +([0-9]+)$', 2, 's') END AS id,
    CASE WHEN kind = 'address' THEN regexp_extract(value, '^([0-9]+) +(.+)$', 2, 's')
         ELSE regexp_extract(value, '^(.+?) +([0-9]+)$', 1, 's') END AS name
  FROM routed WHERE kind IS NOT NULL
), fac AS (SELECT line_id, name AS factory_name, id AS address_id FROM typed WHERE kind = 'factory'),
adr AS (SELECT line_id, id AS address_id, name AS address_name FROM typed WHERE kind = 'address')
"""


def site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_lines")


def split_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the mixed lines as factory and address tables, and return both as (line_id, kind, id, name)."""
    path = work_path(spark, "sites")
    land_sites(site_lines(spark, tables_dir), f"{path}/factories", f"{path}/addresses", f"{path}/quarantine")
    factories = spark.read.parquet(f"{path}/factories").select(
        "line_id", F.lit("factory").alias("kind"), F.col("address_id").alias("id"), F.col("factory_name").alias("name")
    )
    addresses = spark.read.parquet(f"{path}/addresses").select(
        "line_id", F.lit("address").alias("kind"), F.col("address_id").alias("id"), F.col("address_name").alias("name")
    )
    return factories.unionByName(addresses)


SPLIT_SITE_LINES_SQL = SITE_FIELDS_SQL + "SELECT line_id, kind, id, name FROM typed"


def land_sites(site_lines_df: DataFrame, factories_path: str, addresses_path: str, quarantine_path: str) -> None:
    """Write the factory and address tables and the malformed lines to new folders (headers are dropped)."""
    parsed = records.parse_site_lines(site_lines_df)
    bad = parsed.where(F.col(records.REASON) == "malformed").select("line_id", "value", records.REASON)
    bad.write.parquet(quarantine_path)
    good = records.accepted(parsed)
    good.where(F.col("kind") == "factory").select(
        "line_id", F.col("name").alias("factory_name"), F.col("id").alias("address_id")
    ).write.parquet(factories_path)
    good.where(F.col("kind") == "address").select(
        "line_id", F.col("id").alias("address_id"), F.col("name").alias("address_name")
    ).write.parquet(addresses_path)


def join_factories_to_addresses(sites: DataFrame) -> DataFrame:
    fac = records.factories(sites).select("factory_name", "address_id")
    adr = records.addresses(sites).select(F.col("address_id").alias("_aid"), "address_name")
    return fac.join(adr, F.col("address_id") == F.col("_aid")).select("factory_name", "address_name")


def factory_address_join(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(factory_name, address_name) for every factory line and address line sharing an address id.

    Also written to ``<out>/text``.
    """
    return run_factory_address_join(site_lines(spark, tables_dir).select("line_id", "value"), f"{out or work_path(spark, 'site-names')}/text")


FACTORY_ADDRESS_JOIN_SQL = SITE_FIELDS_SQL + """
SELECT f.factory_name, a.address_name FROM fac f JOIN adr a ON f.address_id = a.address_id
"""


def run_factory_address_join(site_lines_df: DataFrame, out_path: str) -> DataFrame:
    """Batch job: one header 'factoryName<TAB>addressName' per part file, then the joined rows, which are returned."""
    pairs = stored(join_factories_to_addresses(site_lines_df), "site-names")
    write_pairs_with_header(pairs, ["factory_name", "address_name"], ["factoryName", "addressName"], out_path)
    return pairs


def factories_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory lines whose address id has no address line."""
    sites = site_lines(spark, tables_dir).select("line_id", "value")
    ids = records.addresses(sites).select("address_id").distinct()
    return records.factories(sites).join(ids, "address_id", "left_anti").select("line_id", "factory_name", "address_id")


FACTORIES_WITHOUT_ADDRESS_SQL = SITE_FIELDS_SQL + """
SELECT line_id, factory_name, address_id FROM fac WHERE address_id NOT IN (SELECT address_id FROM adr)
"""


def factories_per_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address id: distinct names it is listed under and factory lines pointing to it."""
    sites = site_lines(spark, tables_dir).select("line_id", "value")
    names = records.addresses(sites).groupBy("address_id").agg(F.count_distinct("address_name").alias("names"))
    fac = records.factories(sites).groupBy("address_id").agg(F.count(F.lit(1)).alias("factories"))
    return names.join(fac, "address_id", "left").select(
        "address_id", "names", F.coalesce("factories", F.lit(0)).cast("bigint").alias("factories")
    )


FACTORIES_PER_ADDRESS_SQL = SITE_FIELDS_SQL + """
SELECT a.address_id, count(DISTINCT a.address_name)::BIGINT AS names,
       (SELECT count(*) FROM fac f WHERE f.address_id = a.address_id)::BIGINT AS factories
FROM adr a GROUP BY a.address_id
"""
