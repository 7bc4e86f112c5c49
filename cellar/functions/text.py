"""Tokenizers and field splitters, all JVM-side column expressions.

Whitespace tokens are maximal runs of characters other than space, tab, line feed, carriage return
and form feed. Vertical tab and no-break space are ordinary characters, so ``\\s`` must not be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters of a whitespace token: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = " \t\n\r\f"
WORD_SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"


def word_tokens(line: Column) -> Column:
    """Array of whitespace tokens of ``line``; an empty or blank line gives an empty array."""
    return F.array_remove(F.split(line, WORD_SPLIT_PATTERN), "")


def nonempty_fields(line: Column, delimiter: str) -> Column:
    """Split on a single literal character, dropping empty fields so later fields shift left."""
    pattern = "\\" + delimiter if not delimiter.isalnum() else delimiter
    return F.array_remove(F.split(line, pattern), "")


def space_fields(line: Column) -> Column:
    """Fields separated by the space character only; runs collapse and a tab is not a separator."""
    return nonempty_fields(line, " ")


def comma_fields(line: Column) -> Column:
    return nonempty_fields(line, ",")


def field(fields: Column, position: int) -> Column:
    """1-based field of an array, NULL past the end (safe under ANSI mode)."""
    return F.get(fields, position - 1)
