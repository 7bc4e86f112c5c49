"""Turn the raw ``documents`` table into a clean, mixed and sharded training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on. Its result is written
before the next stage starts, so a stage that fails can be repeated from the one before it.

Defined results: documents whose text is null or has no letter are dropped with those of no clear language,
and of repeated rows one stays until sources are mixed. All columns but ``shard`` are as in ``documents``. An
empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import decontamination, language, mixing, near_copies, sharding
from cellar.llm.text import unused_name
from cellar.session import read_table, work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    learned = language.learn_dictionaries(language.learning_rows(docs))
    own = unused_name(docs, "language")  # so that no column of the documents is replaced
    added = (own, f"{own}_score", f"{own}_rejected")
    return language.identify(docs, learned, added).where(~F.col(added[2])).drop(*added)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until every source has its target share of words."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    return sharding.with_shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("benchmark", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
