"""cellar: batch and streaming analytics over landed text records and sparse cell tables, on Spark.

The package is organised by role:

* ``cellar.functions`` -- column expressions shared by every job (tokenizers, strict parsers).
* ``cellar.sources``   -- readers that turn raw landed lines into typed tables plus quarantine,
  text sinks, and the cell-table store (catalog, snapshots).
* ``cellar.operators`` -- reusable building blocks (bucketed running sums, global position numbering,
  top-k, connected components).
* ``cellar.plans``     -- the jobs themselves, each a ``DataFrame -> DataFrame`` function plus a
  thin ``(spark, tables_dir)`` entry point that reads ``<tables_dir>/<table>.parquet``.
* ``cellar.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
