"""Approximate jobs checked against exact answers on the sf0.01 tables, within their stated bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from cellar.plans import payments, scores, words
from cellar.sources import records
from cellar.session import read_table

from conftest import duck


def test_distinct_users_estimate_within_five_percent(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck(sf001, payments.SHOP_DAILY_DISTINCT_USERS_SQL).rows}
    est = {(r.shop_id, r.day): r.users_est for r in payments.shop_daily_distinct_users_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    sc = records.scores(read_table(spark, sf001, "score_lines")).select("name", "score").collect()
    by_name = defaultdict(list)
    for r in sc:
        if r.score == r.score:
            by_name[r.name].append(r.score)
    got = {r.name: r for r in scores.score_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(by_name)
    for name, vals in by_name.items():
        vals.sort()
        n = len(vals)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90)):
            assert v in vals
            at_most = bisect.bisect_right(vals, v)
            at_least = n - bisect.bisect_left(vals, v)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n


@pytest.mark.parametrize("support", [0.001, 0.02])
def test_heavy_hitters_on_real_text(spark, sf001, support):
    counts = {r[0]: r[1] for r in duck(sf001, words.WORD_COUNT_SQL).rows}
    if support == 0.02:
        assert len(counts) > 65 / support  # more tokens than the sketch tracks
    total = sum(counts.values())
    found = {r.word: r.share_est for r in words.heavy_hitter_words_approx(spark, sf001, support).collect()}
    must = {w for w, c in counts.items() if c >= support * total}
    never = {w for w, c in counts.items() if c < 0.9 * support * total}
    assert must <= set(found) and not (set(found) & never)
    for w, share in found.items():
        assert abs(share - counts[w] / total) <= 0.1 * counts[w] / total
