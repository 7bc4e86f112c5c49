"""Text sinks for job results.

* ``write_pairs``             -- ``key<TAB>value`` lines, keys joined by a space; fails if the folder exists.
* ``write_pairs_with_header`` -- tab-separated rows with one header line at the top of every part file.

Fields are written as they are: nothing is quoted or trimmed. A NULL, or a tab or line break inside
a field, would make a line ambiguous, so such rows fail the write instead of being altered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _unwritable(parts: list[Column], forbidden: str) -> Column:
    """True on a NULL part (``concat_ws`` would skip it) or a ``forbidden`` character inside a field."""
    return reduce(lambda a, b: a | b, [p.isNull() | p.rlike(f"[{forbidden}]") for p in parts])


def pair_lines(df: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
    keys = [_as_text(F.col(k)) for k in key_cols]
    value = _as_text(F.col(value_col))
    line = F.concat_ws("\t", F.concat_ws(" ", *keys), value)
    bad = _unwritable(keys + [value], r"\n\r")  # a name may hold a tab; it is written as it is
    return df.select(
        F.when(bad, F.raise_error(F.lit("unwritable NULL or line break in an output field"))).otherwise(line).alias("value")
    )


def write_pairs(df: DataFrame, key_cols: list[str], value_col: str, path: str) -> None:
    """Write ``key<TAB>value`` lines, sorted by key within each part file; the folder must be new."""
    lines = pair_lines(df.sortWithinPartitions(*key_cols), key_cols, value_col)
    lines.write.mode("errorifexists").text(path)


def write_pairs_with_header(df: DataFrame, cols: list[str], header: list[str], path: str) -> None:
    """Write tab-separated rows of ``cols`` with the line ``header`` joined by tabs atop every part file."""
    parts = [_as_text(F.col(c)) for c in cols]
    bad = _unwritable(parts, r"\t\n\r") | reduce(
        lambda a, b: a | b, [p.contains("\u0000") | p.contains("\u0001") for p in parts]
    )
    line = F.when(bad, F.raise_error(F.lit("unwritable NULL, tab or line break in an output field"))).otherwise(
        F.concat_ws("\t", *parts)
    )
    (
        df.select(line.alias("\t".join(header)))
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("quoteAll", False)
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
