"""Small document tables with awkward rows, made up for these tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, source string, lang string, size long, word string"

BASE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and repeated texts, a repeated row, a long text, and columns whose names clash with inner ones."""
    rows = [
        (1, BASE, "a", "en", 7, "x"),
        (2, BASE, "a", "en", 7, "x"),
        (3, BASE.replace("word30", "other"), "b", "en", 7, None),
        (4, "  spaced\t out \r\n text ", None, None, None, None),
        (5, " spaced out text ", None, "fr", None, None),
        (6, "", "b", None, 1, None),
        (7, None, "b", "en", 1, None),
        (8, "12 34 !!", "c", "en", 1, None),
        (9, "one two", "c", "en", 1, None),
        (9, "one two", "c", "en", 1, None),
        (10, "long " * 30_000, "a", "en", 1, None),
        (None, "no id", "a", "en", 1, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
