"""Laws of the blocks by which near copies meet, and of the tables that are joined. The sets are random numbers."""

from __future__ import annotations

import numpy as np

from cellar.llm import near_copies


def random_set(draws: np.random.Generator, size: int) -> np.ndarray:
    return np.unique(draws.integers(0, 1 << 64, size, np.uint64))


def test_similar_sets_share_as_many_blocks_as_each_has_to_spare():
    draws = np.random.default_rng(5)
    for size in [*range(1, 60), *range(60, 1500, 37)]:
        both = random_set(draws, size)
        apart = size // 3  # the most that two sets with `size` in common and a similarity of 3/4 can have apart
        for only_a in {0, apart // 2, apart}:
            a = np.sort(np.concatenate([both, random_set(draws, only_a)]))
            b = np.sort(np.concatenate([both, random_set(draws, apart - only_a)]))
            common = np.intersect1d(near_copies._signatures(a), near_copies._signatures(b))
            spare_a, spare_b = near_copies._spare_blocks(a), near_copies._spare_blocks(b)
            whole = common[common & np.uint64(2) == 0]
            parities = spare_a.keys() & spare_b.keys()
            assert len(common) and any(np.sum(whole & np.uint64(1) == p) >= max(spare_a[p], spare_b[p]) for p in parities)


def test_a_set_sends_fewer_blocks_than_shingles():
    draws = np.random.default_rng(6)
    assert max(len(near_copies._signatures(random_set(draws, size))) / size for size in range(500, 3000, 50)) < 0.8


def test_texts_that_are_not_wanted_are_dropped_before_they_are_moved(spark, capsys):
    docs = spark.range(-5_000, 5_000).selectExpr("xxhash64(id) AS doc", "string(id) AS text")
    ids = docs.where("int(text) % 100 = 0").select("doc")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = near_copies._texts(ids.unionByName(ids), docs.unionByName(docs))
        texts.explain()
        found = sorted(int(row.text) for row in texts.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert found == list(range(-5_000, 5_000, 100))
    assert 0 < plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    assert near_copies._likely(docs, ids).count() < 150


def test_documents_that_share_a_short_name_are_paired(spark):
    numbers = [5 << 32, (5 << 32) + 1, (5 << 32) + 2, 6 << 32, -1, -2]
    docs = spark.createDataFrame([(n,) for n in numbers], "doc long")
    pairs = {tuple(row) for row in near_copies._namesakes(docs).collect()}
    assert pairs == {(numbers[0], numbers[1]), (numbers[0], numbers[2]), (numbers[1], numbers[2]), (-2, -1)}
    sent = near_copies._deal([np.array([4], np.uint64)] * len(numbers), numbers, 16).column(2)[0].as_py()
    assert np.frombuffer(sent, np.uint32).tolist() == [row[0] for row in docs.select(near_copies._name("doc")).collect()]
