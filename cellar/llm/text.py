"""Shared helpers: white-space handling, and names for added columns.

White space is handled by plain byte replacements, which are several times faster than patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` starts with it in any case."""
    while any(column.lower().startswith(name) for column in rows.columns):
        name += "_"
    return name


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null counts as empty."""
    flat = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\f\r", F.coalesce(text, F.lit("")))
    return F.when(F.contains(flat, F.lit("  ")), F.regexp_replace(flat, " {2,}", " ")).otherwise(flat)


def word_total(text: Column) -> Column:
    """Number of words between ASCII white space; one-spaced words are one more than their spaces."""
    words = F.trim(one_spaced(text))
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", F.lit(0)).otherwise(spaces + 1).cast("bigint")
