"""Hard negatives against a plain search over all rows. All vectors are made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm import hard_negatives
from cellar.llm.hard_negatives import mine_hard_negatives, strassen
from cellar.session import stored

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, id string"


def plain_search(rows, is_anchor):
    usable = {(r[0], r[2], tuple(math.floor(256 * float(x)) for x in r[1])) for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])}
    found = []
    for anchor, label, vector in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for i, k, v in usable)
            positives = [(s, i) for s, i, k in scored if k == label and i != anchor][:5]
            for p, positive in positives:
                window = [(i, -s) for s, i, k in scored if k != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
                found += [(anchor, positive, rank + 1, i, -p, s) for rank, (i, s) in enumerate(window)]
    return sorted(found)


def mined(spark, rows, step):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % step == 0)).collect())


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (130, 66, 301), (64, 64, 64), (65, 65, 65)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(2**20), 2**20, shape[:2]), rng.integers(-(2**20), 2**20, shape[1:])
    assert (strassen(a, b, leaf=8) == a @ b).all()


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 3)
    draw = random.Random(5)
    # few different values, so that scores tie often
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)], draw.randrange(3), "x", None) for i in range(300)]
    rows += [(300, None, 1, "x", None), (302, [1.0] * 6, None, None, None), (304, [1.0, None], 1, None, None), (306, [float("nan")] * 6, 1, None, None)]
    rows += [(308, [float("inf")] * 6, 1, None, None), (310, [], 1, None, None), (312, [0.5, 0.5], 2, None, None), (None, [0.5] * 6, 0, None, None)]
    rows += [(0, *rows[0][1:])] * 60 + [(7, *rows[7][1:])] * 60  # an anchor and a candidate that come many times
    expected = plain_search(rows, lambda i: i % 20 == 0)
    assert len(expected) > 100
    assert mined(spark, rows, 20) == expected


def test_tables_without_anchors_or_rows_give_nothing(spark):
    assert mined(spark, [(1, [0.5], 1, None, None)], 20) == []
    assert mined(spark, [(20, [0.5], 1, None, None)], 20) == []
    assert mined(spark, [], 20) == []


def test_repeated_tiles_do_not_pass_through_the_driver(spark, capsys):
    tiles = stored(spark.createDataFrame([(1, bytearray(8))], "width int, tile binary"), "made-up-tiles")
    met = hard_negatives._met(tiles, tiles)
    met.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert met.count() == 1
