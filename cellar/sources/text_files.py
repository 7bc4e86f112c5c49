"""Land folders of raw text files as one table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import stored

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file_name, value`` of every line in the UTF-8 files below ``folder``, subfolders included.

    ``folder`` is an absolute path or a URI. A line ends at a line feed, a carriage return, or both
    together. ``file_name`` is the path below the folder. ``line_id`` differs in every row; it can change
    from one read to the next, so use :func:`land_text_files` to keep it. Files whose names start with
    ``_`` or ``.`` are skipped, as everywhere in Spark.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder.rstrip("/"))
    # Paths come percent-encoded; a plus sign stands for itself in them.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = F.regexp_replace(F.lit(folder.rstrip("/")), _SCHEME, "")
    name = F.substring(F.regexp_replace(path, _SCHEME, ""), F.char_length(root) + 2, F.lit(1 << 30))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), name.alias("file_name"), "value")


def land_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of :func:`read_text_files` as a stored table."""
    return stored(read_text_files(spark, folder), "text-lines")
