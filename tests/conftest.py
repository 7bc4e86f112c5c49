"""Shared fixtures: one local Spark session, the data folder, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
from decimal import Decimal
import pytest

from cellar.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="cellar-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellar-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cellar-test-")


class Rows:
    """Result rows as plain Python values (None for NULL, float('nan') for NaN)."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self) -> int:
        return len(self.rows)


def duck(tables_dir: str, sql: str) -> Rows:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected: Rows, rel: float = 1e-9) -> None:
    """Compare a Spark DataFrame (or Rows) with expected rows as multisets, floats within ``rel``."""
    if not isinstance(actual, Rows):
        actual = spark_rows(actual)
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    a, e = _sorted(actual.rows), _sorted(expected.rows)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=rel, abs=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
